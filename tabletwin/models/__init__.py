"""Models fitted to a table: synthetic data generators, mixture models and the fraud classifier."""
