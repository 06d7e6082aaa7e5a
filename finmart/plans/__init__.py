"""The warehouse built from the generic operators."""
