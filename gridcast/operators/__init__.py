"""DataFrame operators: keyed series windows, statistics, change application and models."""
