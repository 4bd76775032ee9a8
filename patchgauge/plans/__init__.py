"""Batch jobs that chain operators and write the results as named tables under an output directory."""
