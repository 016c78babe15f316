"""Data sources and storage: source systems, tables and JSON records."""
