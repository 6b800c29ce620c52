"""Column functions: text, vectors and model wrappers."""
