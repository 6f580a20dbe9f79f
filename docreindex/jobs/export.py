"""Jobs over the JSON-lines export of the collection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.functions.columns import json_text
from docreindex.jobs import common
from docreindex.sources import export
from docreindex.sources.scan import scan_inferred
from docreindex.session import new_table_path

log = logging.getLogger("docreindex")


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "export_lines")


def load_account_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the export under the fixed schema, quarantining lines that do not fit."""
    load = export.load_export(_lines(spark, table_dir))
    log.info("export: %d valid line(s), %d duplicate(s), %d quarantined", load.valid, load.duplicates,
             load.quarantined)
    return load.documents.select("_id", "line_id", "accountId", "version",
                                 json_text(F.col("esDocument")).alias("esDocument"))


def load_account_export_inferred(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the export as JSON-lines files, letting the reader infer the schema.

    The lines are written out as text once (byte-order marks dropped), exactly
    as an export folder would hold them, and read back with inference; lines
    that do not parse land in ``_corrupt_record``.
    """
    folder = new_table_path(spark, "export-text")
    _lines(spark, table_dir).select(F.regexp_replace("line", "^﻿", "").alias("value")) \
        .write.text(folder)
    return scan_inferred(spark, folder, "json", {"mode": "PERMISSIVE"})


def export_newer_than_source(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts whose exported documents carry a newer version than the live collection."""
    valid = export.valid_documents(export.parse_export_lines(_lines(spark, table_dir)))
    exported = valid.groupBy("accountId").agg(F.max("version").alias("export_version")) \
        .filter(F.col("export_version").isNotNull())
    source = (common.accounts(spark, table_dir).filter(F.col("accountId").isNotNull())
              .groupBy("accountId").agg(F.max("version").alias("source_version")))
    return (exported.join(source, "accountId", "left")
            .filter(F.col("source_version").isNull() | (F.col("source_version") < F.col("export_version")))
            .select("accountId", "export_version", "source_version"))
