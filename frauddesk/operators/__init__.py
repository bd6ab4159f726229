"""DataFrame-to-DataFrame operators: ordering, sampling, labels, encoding, features,
profiling, weighting, models and evaluation."""
