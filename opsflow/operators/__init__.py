"""DataFrame building blocks: top-1 per key, asset joins, alert steps, time series, graphs, similarity, merges."""
