"""Trip transformations. Each takes and returns a DataFrame and performs no I/O."""
