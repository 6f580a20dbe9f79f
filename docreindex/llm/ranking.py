"""Exact ranks and running totals in a pseudo-random order, balanced however rows are grouped.

Rows carry an order value spread evenly over [0, 1), such as a seeded hash.
Its range is cut into equal cells; totals per group and cell are summed
up over cells, and each row then only needs its place within its own cell.
A group that holds a third of all rows is thereby spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffled_order(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) that depends on ``seed`` and ``keys`` only, so reruns order rows alike."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def with_running_total(df: DataFrame, group: list[str], order: str, ties: list[str], amount: str | Column,
                       name: str, cells: int = 4096) -> DataFrame:
    """Add ``name``: the total of ``amount`` over the rows of the same group up to and including this one.

    Rows stand by ``order`` (a double in [0, 1)), then ``ties``; null group values form a group.
    ``df`` is read twice, so pass a stored or cheap frame.
    """
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_g{i}") for i, g in enumerate(group)]
    keys += [F.col(g).isNull().alias(f"_n{i}") for i, g in enumerate(group)]
    cell = F.floor(F.col(order) * cells).cast("int").alias("_cell")
    df = df.withColumn("_amount", amount if isinstance(amount, Column) else F.col(amount)).select("*", *keys, cell)
    by = [f"_{k}{i}" for k in "gn" for i in range(len(group))]
    cell_totals = df.groupBy(*by, "_cell").agg(F.sum("_amount").alias("_cell_total"))
    before = Window.partitionBy(*by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cell_totals.select(*by, "_cell", F.coalesce(F.sum("_cell_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_cell").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(offsets, [*by, "_cell"]).withColumn(name, F.col("_before") + F.sum("_amount").over(within))
            .drop(*by, "_cell", "_amount", "_before"))
