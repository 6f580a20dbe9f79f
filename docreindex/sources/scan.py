"""Scans of a document collection through any Spark connector.

The format and options are parameters, so a document-store connector plugs in
unchanged; files (Parquet, JSON lines) work the same way.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docreindex.functions.columns import conform
from docreindex.schema import document_schema


def scan_typed(spark: SparkSession, schema: StructType | str, path: str | None = None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read under a supplied schema (a ``StructType``, its JSON text, or DDL): no inference."""
    if isinstance(schema, str):
        schema = StructType.fromJson(json.loads(schema)) if schema.lstrip().startswith("{") \
            else StructType.fromDDL(schema)
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(path) if path else reader.load()


def scan_inferred(spark: SparkSession, path: str | None = None, fmt: str = "json",
                  options: dict | None = None) -> DataFrame:
    """Read letting the connector infer the schema; consumers must select fields by name."""
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(path) if path else reader.load()


def conform_documents(df: DataFrame, column: str = "esDocument") -> DataFrame:
    """Give an inferred document column the canonical body shape (missing fields as typed nulls)."""
    target = document_schema()
    if column not in df.columns:
        return df.withColumn(column, F.lit(None).cast(target))
    return df.withColumn(column, conform(F.col(column), df.schema[column].dataType, target))
