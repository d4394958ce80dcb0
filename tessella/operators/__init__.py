"""DataFrame-in, DataFrame-out operators: images, vectors, models and metrics."""
