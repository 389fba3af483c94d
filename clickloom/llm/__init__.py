"""Text preprocessing for language-model training: extraction, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage.

The document operators read ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- A null ``doc_id`` sorts last.
- A repeated row counts as a separate document and as an exact duplicate of the original.
- Extra columns may have any name. They are ignored, or passed through by operators that return their input rows.
- Empty input produces an empty result with the same output schema.
"""
