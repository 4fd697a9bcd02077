"""Data sources and sinks: files, catalogs and databases."""
