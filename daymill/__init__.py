"""PySpark jobs that turn daily files into partitioned tables, aggregates and reports."""

__version__ = "0.1.0"
