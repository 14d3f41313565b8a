"""DataFrame operators: customer features, labels, preprocessing, models, metrics, profiling."""
