"""Size-balanced sharding."""
