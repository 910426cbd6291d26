"""Data quality, master data management and SCD Type 2 dimensions on PySpark."""

from lakewarden.context import RunContext

__all__ = ["RunContext"]
