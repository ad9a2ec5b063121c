"""Column-agnostic ``DataFrame -> DataFrame`` operators: filters, statistics, encoders, models."""
