"""Writers for the raw zones, the processed metrics and keyed tables."""
