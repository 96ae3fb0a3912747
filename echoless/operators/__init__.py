"""Table-agnostic DataFrame transformations. Most also support streaming DataFrames."""
