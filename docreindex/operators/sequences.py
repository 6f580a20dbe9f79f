"""Ordered per-key computations that stay balanced when one key is huge.

A window partitioned by the key alone sends every row of a key to one task;
with one account carrying a large share of the rows that task becomes the
whole job.  Here rows are range-partitioned by ``(key, order)`` instead, so a
hot key is spread over many consecutive partitions, and the partition index
is written with the rows.  Windows then run per
``(key, partition)``, and the few facts that cross a partition boundary (the
last row of a key in the previous partition, the latest burst start so far,
row counts before a partition) come from a per-partition summary whose size
is bounded by keys plus partitions, joined back on ``(key, partition)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docreindex.session import materialize

PART = "_part"


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on ``cols`` treating nulls as equal (a null key is a key like any other)."""
    r = right.select(*[F.col(c).alias("_r_" + c) for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col("_r_" + c)) for c in cols]
    return left.join(r, cond, "left").drop(*["_r_" + c for c in cols])


def range_sorted(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition by key then order, tag each row with its partition index, and write it once.

    The partition index is a physical fact of one execution: range bounds come
    from sampling, and a re-evaluated shuffle may sample rows in another order.
    Writing the tagged rows makes every later consumer (windows, summaries,
    joins) see the same index, and survives lost executors.  Pass narrow frames
    (keys, order and the few values needed).
    """
    cols = [*_cols(keys), *_cols(order)]
    # adaptive execution may merge neighbouring ranges, which keeps them ordered
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return materialize(ranged.withColumn(PART, F.spark_partition_id()), "ranged")


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v`` holding each value of the previous row of the same key in ``order``."""
    ranged = range_sorted(df, keys, order, partitions)
    local = Window.partitionBy(*keys, PART).orderBy(*order)
    with_lag = ranged.withColumn("_first", F.row_number().over(local) == 1)
    for v in values:
        with_lag = with_lag.withColumn(prefix + v, F.lag(v).over(local))
    last = F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]))
    tails = (ranged.groupBy(*keys, PART).agg(last.alias("_last"))
             .select(*keys, (F.col(PART) + 1).alias(PART),
                     *[F.col("_last")[f"_v{i}"].alias("_carry_" + v) for i, v in enumerate(values)]))
    joined = _join_on(with_lag, tails, [*keys, PART])
    for v in values:
        joined = joined.withColumn(prefix + v, F.when(F.col("_first"), F.col("_carry_" + v))
                                   .otherwise(F.col(prefix + v)))
    return joined.drop("_first", PART, *["_carry_" + v for v in values])


def group_starts(df: DataFrame, keys: list[str], order: list[str], start: Column, start_value: str,
                 name: str = "group_start") -> DataFrame:
    """Label each row with ``start_value`` of the latest row at or before it where ``start`` holds.

    ``start`` must hold on the first row of every key.  Used to cut ordered
    rows into runs (bursts, sessions) that can then be aggregated normally.
    """
    ranged = range_sorted(df.withColumn("_start_at", F.when(start, F.col(start_value))), keys, order)
    local = Window.partitionBy(*keys, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = ranged.withColumn("_local", F.last("_start_at", ignorenulls=True).over(local))
    summary = ranged.groupBy(*keys, PART).agg(F.max("_start_at").alias("_latest"))
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, PART, F.max("_latest").over(before).alias("_carry"))
    return (_join_on(carried, summary, [*keys, PART])
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop("_start_at", "_local", "_carry", PART))


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str = "row_number") -> DataFrame:
    """1-based row number within each key in ``order``, without gathering a key in one task."""
    ranged = range_sorted(df, keys, order)
    local = Window.partitionBy(*keys, PART).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy(*keys, PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (_join_on(numbered, offsets, [*keys, PART])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_local", "_offset", PART))
