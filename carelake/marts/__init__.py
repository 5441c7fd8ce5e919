"""Data marts: keyed tables loaded incrementally from the warehouse, report feeds and clinic databases."""
