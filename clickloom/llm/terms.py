"""Term normalization. A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased."""

from __future__ import annotations

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def fold(text: bytes) -> bytes:
    """Lowercase A to Z in UTF-8 text and replace every non-term byte with a space, preserving the length."""
    return text.translate(_NORMALIZATION_TABLE)
