"""keelson: relational analytics, table maintenance and data validation on Spark DataFrames."""

__version__ = "0.1.0"
