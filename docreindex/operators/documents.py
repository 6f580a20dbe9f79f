"""Projections that shape documents for the index and the model.

The payload is always built before the unindexed fields are dropped, because
it reads them; payload defaults never enter the indexed body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docreindex.functions.columns import struct_without
from docreindex.schema import UNINDEXED_FIELDS

VERSION_TYPE = "external"


def body_type(df: DataFrame, column: str = "esDocument") -> StructType:
    return df.schema[column].dataType


def indexed_body(df: DataFrame, column: str = "esDocument",
                 dropped: tuple[str, ...] = UNINDEXED_FIELDS) -> Column:
    """The document body minus the fields the index must not store."""
    return struct_without(F.col(column), body_type(df, column), dropped)


def drop_unindexed_fields(df: DataFrame, column: str = "esDocument",
                          dropped: tuple[str, ...] = UNINDEXED_FIELDS) -> DataFrame:
    """Replace the body by its indexed form; absent fields are ignored, others pass unchanged."""
    return df.withColumn(column, indexed_body(df, column, dropped))


def flatten_document(df: DataFrame, column: str = "esDocument") -> DataFrame:
    """Lift the body's fields to the top level beside the version (the strict write shape)."""
    return df.select("version", f"{column}.*")


def index_actions(df: DataFrame, index: str, id_column: str = "accountId",
                  column: str = "esDocument") -> DataFrame:
    """One external-versioned index action per row, keyed by ``id_column``."""
    return df.select(
        F.lit(index).alias("_index"),
        F.col(id_column).alias("_id"),
        F.lit(VERSION_TYPE).alias("version_type"),
        F.col("version"),
        indexed_body(df, column).alias("_source"),
    )


def upsert_envelope(df: DataFrame, id_column: str = "accountId", column: str = "esDocument") -> DataFrame:
    """Upsert records ``(accountId, version, doc)`` with the indexed body under ``doc``."""
    return df.select(
        F.col(id_column).alias("accountId"),
        F.col("version"),
        indexed_body(df, column).alias("doc"),
    )


def attach_vector(df: DataFrame, vector: Column, column: str = "esDocument") -> DataFrame:
    """Add ``vector`` to the body as ``resumeVector``; other body fields stay as they were."""
    return df.withColumn(column, F.col(column).withField("resumeVector", vector))
