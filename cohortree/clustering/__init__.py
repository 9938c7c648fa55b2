"""Exact agglomerative clustering for groups of any size, and the underlying nearest-neighbour searches."""
