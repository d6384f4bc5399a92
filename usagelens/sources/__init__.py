"""Sources: the delivered tables, the file manifest, and real extract files."""
