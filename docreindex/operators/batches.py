"""Model batches: reproducible numbering and request bodies.

Rows are numbered within a bucket in a stable order and cut into batches of
at most ``size``; only a bucket's last batch may be short.  Numbering uses the
range-partitioned sequence operator, so a bucket holding a quarter (or more)
of all rows is still numbered by many tasks.  A request body gathers one
batch — at most ``size`` rows — into ``{"resumes": [...]}``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from docreindex.operators.sequences import number_within


def account_bucket(buckets: int = 4, column: str = "accountId") -> Column:
    """Non-negative ``accountId mod buckets``, or -1 for a null id."""
    return F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.pmod(F.col(column), F.lit(buckets))).cast("int")


def assign_batches(df: DataFrame, size: int, bucket: Column, order: list[str]) -> DataFrame:
    """Add ``bucket`` and ``batch`` (0-based) numbering rows by ``order`` within each bucket."""
    if size < 1:
        raise ValueError(f"batch size must be at least 1, got {size}")
    numbered = number_within(df.withColumn("bucket", bucket), ["bucket"], order, "_n")
    return numbered.withColumn("batch", F.floor((F.col("_n") - 1) / F.lit(size)).cast("bigint")).drop("_n")


def encode_requests(batched: DataFrame, payload_json: str, request_id: str, order: str) -> DataFrame:
    """One request per ``(bucket, batch)``: the ids in order and the ``{"resumes": [...]}`` body.

    Rows without a payload (a null document) are left out of the request.
    """
    members = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(request_id).alias("id"),
                                                   F.col(payload_json).alias("p"))))
    grouped = batched.filter(F.col(payload_json).isNotNull()).groupBy("bucket", "batch").agg(members.alias("m"))
    body = F.concat(F.lit('{"resumes":['), F.array_join(F.transform("m", lambda x: x["p"]), ","), F.lit("]}"))
    return grouped.select("bucket", "batch", F.transform("m", lambda x: x["id"]).alias("ids"), body.alias("body"))


MAX_CALL_ENTRIES, MAX_CALL_BYTES = 1000, 5 * 1024 * 1024


class BulkCalls:
    """Places actions into bulk calls in order, as a bulk writer fills its buffer.

    An action starts a new call when the current one already holds
    ``max_entries`` actions or the action's bytes would take it over
    ``max_bytes``, so a single larger action gets a call of its own.
    """

    def __init__(self, max_entries: int = MAX_CALL_ENTRIES, max_bytes: int = MAX_CALL_BYTES):
        if max_entries < 1 or max_bytes < 1:
            raise ValueError("bulk limits must be positive")
        self.max_entries, self.max_bytes = max_entries, max_bytes
        self.call = self.entries = self.used = 0

    def place(self, size: int | None) -> int:
        """The number of the call that the next action, of ``size`` bytes, goes into."""
        size = size or 0
        if self.entries and (self.entries >= self.max_entries or self.used + size > self.max_bytes):
            self.call, self.entries, self.used = self.call + 1, 0, 0
        self.entries, self.used = self.entries + 1, self.used + size
        return self.call


def plan_bulk_calls(actions: DataFrame, max_entries: int = MAX_CALL_ENTRIES, max_bytes: int = MAX_CALL_BYTES,
                    source_col: str = "source", order: str = "_id") -> DataFrame:
    """Show how :class:`BulkCalls` cuts each partition's actions, taken in ``order``.

    Replaces ``source_col`` by its size in ``bytes`` and adds ``part`` (the
    task) and ``call`` (its sequence within the task); no shuffle is added
    beyond the sort within partitions, and documents stay out of Python.
    """
    BulkCalls(max_entries, max_bytes)  # refuses bad limits before any task starts
    sized = actions.withColumn("bytes", F.octet_length(source_col).cast("long")).drop(source_col) \
        .withColumn("part", F.spark_partition_id()).sortWithinPartitions(order)
    schema = StructType(list(sized.schema.fields) + [StructField("call", IntegerType(), False)])

    def cut(batches):
        calls = BulkCalls(max_entries, max_bytes)
        for rb in batches:
            sizes = rb.column(rb.schema.get_field_index("bytes")).to_pylist()
            yield pa.RecordBatch.from_arrays(
                rb.columns + [pa.array([calls.place(b) for b in sizes], type=pa.int32())],
                names=[f.name for f in schema.fields])

    return sized.mapInArrow(cut, schema)
