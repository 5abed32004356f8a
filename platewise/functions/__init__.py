"""Column-level helpers: text reading, hashing and normalisation."""
