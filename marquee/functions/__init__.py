"""Column functions: Java number parsing, release eras, UTF-16 length and Java double text."""
