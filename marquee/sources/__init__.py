"""Readers for delivered data: Parquet bronze tables and CSV delivery files."""

from marquee.sources.deliveries import land_csv_deliveries, read_csv_delivery
from marquee.sources.raw import RawTables

__all__ = ["RawTables", "land_csv_deliveries", "read_csv_delivery"]
