"""Model-based experiments that measure the utility, fidelity and privacy risk of synthetic data."""
