"""Generic DataFrame operators: quantiles, ranking, profiling, inference, keys."""
