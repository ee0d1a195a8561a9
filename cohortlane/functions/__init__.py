"""Column-level helpers: statistics, masks, suppression and frame utilities."""
