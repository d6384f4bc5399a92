"""The corpus tests use the session and data folder of the other tests."""
