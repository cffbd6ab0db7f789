"""Batch jobs that compose operators, write to an output directory and report run metrics."""
