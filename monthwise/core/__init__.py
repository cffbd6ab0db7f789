"""Generic DataFrame operations, independent of panel logic, that scale to large, skewed input."""
