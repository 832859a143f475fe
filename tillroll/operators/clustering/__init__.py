"""Customer clustering algorithms and cluster quality metrics."""
