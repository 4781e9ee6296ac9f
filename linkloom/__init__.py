"""Link analysis for large directed graphs on Spark DataFrames."""

from linkloom.graph import Graph

__all__ = ["Graph"]
