"""Card-transaction analytics on PySpark, from raw files to reporting tables."""

__version__ = "0.1.0"
