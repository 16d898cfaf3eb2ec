"""Reusable DataFrame operators: profiling, statistics, time series, documents, matrices and models."""
