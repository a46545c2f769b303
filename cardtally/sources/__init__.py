"""Readers and writers for input tables, CSV deliveries, the catalog and stored tables."""
