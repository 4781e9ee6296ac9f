"""DataFrame patterns that keep large, skewed and iterative jobs balanced and recoverable."""
