"""Data sources and sinks: tables, source files, warehouses and databases."""
