"""Storage layer: scratch space, published reports and incrementally updated tables."""
