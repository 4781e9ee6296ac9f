"""Graph, matrix and ranking operators that take and return DataFrames."""
