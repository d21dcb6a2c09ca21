"""DataFrame operators: profiling, cleaning, encoding, splitting, kernels, models, metrics, search."""
