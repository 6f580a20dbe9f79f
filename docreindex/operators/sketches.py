"""Approximate summaries with bounded memory per task.

* distinct accounts per group with HyperLogLog++ (``approx_count_distinct``);
* length quantiles with the Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters with two passes: a frequent-items sketch (at most
  ``1/support`` counters per task) proposes candidates, then the candidates —
  a list whose size is bounded by ``1/support`` — are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, groups: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(*groups).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, value: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability with an estimate whose rank error is at most ``1/accuracy``."""
    est = df.agg(F.percentile_approx(value, probabilities, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("v"))
    return est.select(F.inline(pairs)).select(F.col("p"), F.col("v").cast("bigint").alias("estimate"))


def heavy_hitters(df: DataFrame, key: str, event: str, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Keys holding at least about ``share`` of the distinct events, with their event counts.

    Every key above ``share`` is listed and none below ``support``; counts of the
    listed keys are exact.  ``support`` must be below ``share``.
    """
    if not 0 < support < share:
        raise ValueError("support must lie between 0 and share")
    candidates = df.stat.freqItems([key], support).first()[0] or []
    total = df.agg(F.approx_count_distinct(event, 0.01).alias("n")).first()["n"] or 0
    if not candidates or total == 0:
        return df.sparkSession.createDataFrame([], f"{key} bigint, estimate double")
    counted = (df.filter(F.col(key).isin(list(candidates))).groupBy(key)
               .agg(F.count_distinct(event).cast("double").alias("estimate")))
    cut = (share + support) / 2 * total
    return counted.filter(F.col("estimate") >= F.lit(cut))
