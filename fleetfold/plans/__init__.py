"""Planning logic that uses the operators to transform source tables into result DataFrames."""
