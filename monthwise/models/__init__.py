"""Fitted models.

Spark assembles, partitions and aggregates the series. Recurrences and matrix products run in NumPy,
vectorized across series within each task. Only fixed-size parameters and sums are collected from
the executors.
"""
