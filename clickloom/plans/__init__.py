"""Pipeline jobs. Each reads its input directories, composes operators and models, and writes its results."""
