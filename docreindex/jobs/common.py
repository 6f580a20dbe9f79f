"""Standard arguments of the jobs and table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docreindex.operators.filters import Selection
from docreindex.schema import accounts_schema
from docreindex.session import read_table
from docreindex.sources.scan import scan_typed

# The standard reindex run: two searchable lifecycle states, the rest of the
# world, documents active during 2021-2023 (epoch milliseconds, UTC).
STANDARD_STATES = "PUBLISHED,SEARCHABLE"
STANDARD_COUNTRIES = "ROW"
STANDARD_FROM_MS = 1609459200000
STANDARD_TO_MS = 1704067200000
INDEX_NAME = "resumes-v8"

# The second entry point's standard run.
FLAT_STATES = "PUBLISHED,SEARCHABLE"
FLAT_COUNTRIES = "US,CA"
FLAT_FROM = "2021-01-01 00:00:00"
FLAT_TO = "2023-12-31 23:59:59"


def standard_selection() -> Selection:
    return Selection.from_arguments(STANDARD_STATES, STANDARD_COUNTRIES, STANDARD_FROM_MS, STANDARD_TO_MS)


def accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The source collection, read under the fixed document schema (no inference)."""
    return scan_typed(spark, accounts_schema(), f"{table_dir.rstrip('/')}/accounts.parquet", "parquet")


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_dir, name)
