"""Reading and writing the retail data: typed tables, raw text, file formats."""

from .tables import RetailTables, read_table, table_path, tables

__all__ = ["RetailTables", "read_table", "table_path", "tables"]
