"""Data sources and sinks: input tables, archives, the store and databases."""
