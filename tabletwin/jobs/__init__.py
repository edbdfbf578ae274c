"""Jobs that read input paths and write output folders: train, evaluate, visualize, or all three."""
