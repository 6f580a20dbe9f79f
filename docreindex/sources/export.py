"""Loading a JSON-lines export of the collection.

Each line should hold one document ``{"_id": {"$oid": ...}, "accountId": ...,
"version": ..., "esDocument": {...}}``.  Lines are parsed in the JVM under the
fixed document schema; one leading byte-order mark is dropped first.  A line
is valid when it is a JSON object whose ``_id.$oid`` is a string, whose
``accountId`` is an integer or ``{"$numberLong": "<digits>"}``, and whose
``version`` is an integer or null.  Nested values of the wrong JSON type
become null, unknown fields are dropped, and a missing ``esDocument`` is null.
Invalid lines are quarantined with a reason instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from docreindex.schema import document_schema
from docreindex.session import materialize

RAW = "_id string, accountId string, version string, esDocument string"
INTEGER = r"^-?[0-9]+$"
BOM = "﻿"


def _strip_bom(line: Column) -> Column:
    return F.when(line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)


def _loose(dtype: DataType) -> DataType:
    """The type to read ``dtype`` as, so that one misfit neither turns into text nor spoils its whole array."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _loose(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(VariantType())
    return VariantType() if isinstance(dtype, StringType) else dtype


def _fitting(value: Column, dtype: DataType, source: DataType) -> Column:
    """``value``, read as ``source``, as ``dtype``; whatever is of another JSON type becomes null."""
    loose = isinstance(source, VariantType)
    if isinstance(dtype, StructType):
        inner = {f.name: VariantType() if loose else source[f.name].dataType for f in dtype.fields}
        present = F.schema_of_variant(value).startswith("OBJECT") if loose else value.isNotNull()
        return F.when(present, F.struct(*[
            _fitting(F.try_variant_get(value, f"$.{f.name}", "variant") if loose else value[f.name], f.dataType,
                     inner[f.name]).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda v: _fitting(v, dtype.elementType, VariantType()))
    if loose:
        return F.when(F.schema_of_variant(value) == dtype.simpleString().upper(),
                      F.try_variant_get(value, "$", dtype.simpleString()))
    return value


def parse_export_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line; add typed fields plus ``reason`` (null for a valid line)."""
    text = _strip_bom(F.col(line_col))
    body = _loose(document_schema())
    typed = StructType.fromDDL("_id struct<`$oid`: string>, accountId bigint, version bigint").add("esDocument", body)
    parsed = lines.withColumn("_text", text) \
        .withColumn("_raw", F.from_json("_text", RAW)) \
        .withColumn("_typed", F.from_json("_text", typed))
    # ``json_object_keys`` is null unless the whole text is one JSON object, so
    # truncated lines are caught whatever fields a later projection prunes.
    # Spark's JSON functions stop at the end of the first value; inside brackets and
    # inside braces, text that follows the object makes the whole invalid.
    alone = (F.json_array_length(F.concat(F.lit("["), "_text", F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"line":'), "_text", F.lit("}"))).isNotNull()
    is_object = F.json_object_keys(F.col("_text")).isNotNull() & F.coalesce(alone, F.lit(False))
    store_id = F.try_variant_get(F.try_parse_json("_raw._id"), "$['$oid']", "variant")
    oid_ok = F.coalesce(F.schema_of_variant(store_id) == "STRING", F.lit(False))
    long_wrapped = F.from_json(F.col("_raw.accountId"), "struct<`$numberLong`: string>")["$numberLong"]
    wrapped_ok = F.col("_raw.accountId").startswith("{") & long_wrapped.rlike(INTEGER)
    account = F.coalesce(F.col("_typed.accountId"), F.when(wrapped_ok, long_wrapped.cast("bigint")))
    version_ok = F.col("_typed.version").isNotNull() | F.col("_raw.version").isNull()
    reason = (F.when(F.trim(F.col("_text")) == "", F.lit("empty line"))
              .when(~is_object, F.lit("not a JSON object"))
              .when(~oid_ok, F.lit("bad _id"))
              .when(account.isNull(), F.lit("bad accountId"))
              .when(~version_ok, F.lit("bad version")))
    return parsed.select("*", F.col("_typed._id.`$oid`").alias("_id"), account.alias("accountId"),
                         F.col("_typed.version").alias("version"), _fitting(F.col("_typed.esDocument"), document_schema(), body).alias("esDocument"),
                         reason.alias("reason")) \
        .drop("_text", "_raw", "_typed")


def valid_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def first_per_store_id(valid: DataFrame, order: str = "line_id") -> DataFrame:
    """One document per store id: the line that comes first.  ``order`` is unique per line."""
    first = valid.groupBy("_id").agg(F.min(order).alias(order))
    return valid.join(first, ["_id", order], "left_semi").select("_id", order, "accountId", "version", "esDocument")


@dataclass
class ExportLoad:
    documents: DataFrame
    quarantine: DataFrame
    valid: int
    duplicates: int
    quarantined: int


def load_export(lines: DataFrame, documents_path: str | None = None, quarantine_path: str | None = None,
                line_col: str = "line", order: str = "line_id") -> ExportLoad:
    """Parse, quarantine and write the typed document table (one row per store id)."""
    parsed = materialize(parse_export_lines(lines, line_col).select(
        order, "_id", "accountId", "version", "esDocument", "reason"), "export-parsed")
    quarantine = materialize(parsed.filter(F.col("reason").isNotNull()).select(order, "reason"),
                             "export-quarantine", quarantine_path)
    documents = materialize(first_per_store_id(valid_documents(parsed), order), "export-documents",
                            documents_path)
    valid = parsed.filter(F.col("reason").isNull()).count()
    kept = documents.count()
    return ExportLoad(documents, quarantine, valid, valid - kept, quarantine.count())
