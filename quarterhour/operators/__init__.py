"""DataFrame operators: deduplication, fences, interpolation, grids, profiles, measures."""
