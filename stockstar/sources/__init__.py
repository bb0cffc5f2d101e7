"""Reading deliveries and writing layers: staging tables, delimited files, stored tables, views."""

from stockstar.sources.staging import RAW_SCHEMAS, RawTables, SchemaMismatch, conform_delivery, read_raw

__all__ = ["RAW_SCHEMAS", "RawTables", "SchemaMismatch", "conform_delivery", "read_raw"]
