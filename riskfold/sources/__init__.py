"""Declared schemas, readers and writers for the credit source tables."""

from riskfold.sources.schemas import CREDIT_TABLES, TABLE_DDL, ddl_schema, table_schema
from riskfold.sources.tables import SchemaMismatch, check_schema, load, read_table, table_path

__all__ = [
    "CREDIT_TABLES", "TABLE_DDL", "ddl_schema", "table_schema",
     "SchemaMismatch", "check_schema", "load", "read_table",
    "table_path",
]
