"""Order analytics on Spark: clean raw flat exports, load a star schema and build reports."""

__version__ = "0.1.0"
