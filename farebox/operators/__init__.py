"""DataFrame operators: report filters and window bounds, line decoding and
validation, the per-vendor window summary in arrival order, and the parallel
running aggregate."""
