"""Domain workflows built from the generic operators."""
