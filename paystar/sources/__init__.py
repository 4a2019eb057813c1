"""Reading the raw payment tables and storing results."""

from paystar.sources.tables import Star, read_star, read_raw_table

__all__ = ["Star", "read_star", "read_raw_table"]
