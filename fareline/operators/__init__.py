"""DataFrame operators the metrics are built from."""
