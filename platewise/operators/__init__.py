"""Table-level operators built from DataFrame transformations."""
