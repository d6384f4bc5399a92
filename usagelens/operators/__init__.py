"""DataFrame operators: the three layers, filters, ranking and join helpers."""
