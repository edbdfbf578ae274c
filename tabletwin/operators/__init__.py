"""DataFrame transformations for profiling, comparing and screening tables."""
