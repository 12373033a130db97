"""Declared table schemas, typed readers and writers."""

from tillhouse.sources.schemas import SCHEMAS, SHOP_TABLES
from tillhouse.sources.tables import (ShopTables, jdbc_options, jdbc_scan, load_tables,
                                      read_if_written, typed_scan, write_batch, write_table)

__all__ = ["SCHEMAS", "SHOP_TABLES", "ShopTables", "jdbc_options", "jdbc_scan", "load_tables",
           "read_if_written", "typed_scan", "write_batch", "write_table"]
