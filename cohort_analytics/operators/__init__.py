"""Generic DataFrame operators: cleaning, quantiles, profiling and statistics."""
