"""DataFrame-in, DataFrame-out operators for profiling, features, splits, ranking and evaluation."""
