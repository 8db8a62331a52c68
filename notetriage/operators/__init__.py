"""Table operators that take and return DataFrames."""
