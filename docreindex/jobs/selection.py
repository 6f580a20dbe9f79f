"""Selection jobs: which account documents a reindex run would pick."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.jobs import common
from docreindex.operators import filters
from docreindex.operators.sinks import sink_dry_run


def _ids(df: DataFrame) -> DataFrame:
    return df.select("_id")


def filter_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents in the listed nested lifecycle states."""
    return _ids(filters.filter_state(common.accounts(spark, table_dir), "PUBLISHED,SEARCHABLE"))


def filter_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents in the listed nested countries (US or CA)."""
    return _ids(filters.filter_country(common.accounts(spark, table_dir), "US,CA"))


def filter_rest_of_world(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents outside the home country (the list holds ROW)."""
    return _ids(filters.filter_country(common.accounts(spark, table_dir), "ROW,US"))


def filter_active_from(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents active at or after the standard lower bound on either date."""
    return _ids(filters.filter_active_from(common.accounts(spark, table_dir), common.STANDARD_FROM_MS))


def filter_active_to(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents active before the standard upper bound on either date."""
    return _ids(filters.filter_active_to(common.accounts(spark, table_dir), common.STANDARD_TO_MS))


def filter_active_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents passing both standard bounds, each possibly by a different date."""
    return _ids(filters.filter_active_window(common.accounts(spark, table_dir),
                                             common.STANDARD_FROM_MS, common.STANDARD_TO_MS))


def filter_flat_state_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """The second entry point's selection on the flat state and country."""
    return _ids(filters.filter_flat_state_country(common.accounts(spark, table_dir),
                                                  common.FLAT_STATES, common.FLAT_COUNTRIES))


def filter_modified_between(spark: SparkSession, table_dir: str) -> DataFrame:
    """The second entry point's selection on the flat modification time."""
    return _ids(filters.filter_modified_between(common.accounts(spark, table_dir),
                                                common.FLAT_FROM, common.FLAT_TO))


def selection_breakdown(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents the standard selection keeps, per nested state and country as stored."""
    picked = filters.select_documents(common.accounts(spark, table_dir), common.standard_selection())
    return (picked.groupBy(F.col("esDocument.state").alias("state"), F.col("esDocument.country").alias("country"))
            .agg(F.count(F.lit(1)).alias("selected")))


def _month_starts(year: int) -> list[dt.date]:
    return [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]


def _epoch_ms(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def reindex_by_monthly_windows(spark: SparkSession, table_dir: str, year: int = 2021) -> DataFrame:
    """How many documents each monthly incremental window of ``year`` selects.

    One scan: every row is tested against the twelve window predicates and
    exploded into the months it passes, so a row may count in several months.
    Months selecting nothing still appear with 0.
    """
    starts = _month_starts(year)
    windows = [(starts[i], _epoch_ms(starts[i]), _epoch_ms(starts[i + 1])) for i in range(12)]
    state = filters.state_predicate("PUBLISHED,SEARCHABLE")
    months = F.array_compact(F.array(*[
        F.when(filters.active_window_predicate(lo, hi), F.lit(month)) for month, lo, hi in windows
    ]))
    counted = (common.accounts(spark, table_dir).filter(state)
               .select(F.explode(months).alias("month"))
               .groupBy("month").agg(F.count(F.lit(1)).alias("selected")))
    calendar = spark.createDataFrame([(m,) for m, _, _ in windows], "month date")
    return (calendar.join(counted, "month", "left")
            .select("month", F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected")))


def reindex_dry_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the standard selection to completion, write nothing, report the count."""
    picked = filters.select_documents(common.accounts(spark, table_dir), common.standard_selection())
    return spark.createDataFrame([(sink_dry_run(picked),)], "selected bigint")


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

_STANDARD = """esDocument.state IN ('PUBLISHED', 'SEARCHABLE')
  AND esDocument.country IS NOT NULL AND esDocument.country <> 'US'
  AND (esDocument.lastModified >= 1609459200000 OR esDocument.jsLastAppliedDate >= 1609459200000)
  AND (esDocument.lastModified < 1704067200000 OR esDocument.jsLastAppliedDate < 1704067200000)"""

FILTER_STATE_SQL = "SELECT _id FROM accounts WHERE esDocument.state IN ('PUBLISHED', 'SEARCHABLE')"
FILTER_COUNTRY_SQL = "SELECT _id FROM accounts WHERE esDocument.country IN ('US', 'CA')"
FILTER_REST_OF_WORLD_SQL = (
    "SELECT _id FROM accounts WHERE esDocument.country IS NOT NULL AND esDocument.country <> 'US'")
FILTER_ACTIVE_FROM_SQL = ("SELECT _id FROM accounts WHERE esDocument.lastModified >= 1609459200000 "
                          "OR esDocument.jsLastAppliedDate >= 1609459200000")
FILTER_ACTIVE_TO_SQL = ("SELECT _id FROM accounts WHERE esDocument.lastModified < 1704067200000 "
                        "OR esDocument.jsLastAppliedDate < 1704067200000")
FILTER_ACTIVE_WINDOW_SQL = """SELECT _id FROM accounts
WHERE greatest(esDocument.lastModified, esDocument.jsLastAppliedDate) >= 1609459200000
  AND least(esDocument.lastModified, esDocument.jsLastAppliedDate) < 1704067200000"""
FILTER_FLAT_STATE_COUNTRY_SQL = (
    "SELECT _id FROM accounts WHERE state IN ('PUBLISHED', 'SEARCHABLE') AND country IN ('US', 'CA')")
FILTER_MODIFIED_BETWEEN_SQL = """SELECT _id FROM accounts
WHERE lastModifiedDate >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
  AND lastModifiedDate <= TIMESTAMPTZ '2023-12-31 23:59:59+00'"""
SELECTION_BREAKDOWN_SQL = f"""SELECT esDocument.state AS state, esDocument.country AS country, count(*) AS selected
FROM accounts WHERE {_STANDARD} GROUP BY ALL"""
REINDEX_DRY_RUN_SQL = f"SELECT count(*) AS selected FROM accounts WHERE {_STANDARD}"
REINDEX_BY_MONTHLY_WINDOWS_SQL = """WITH months AS (
  SELECT range::DATE AS month, epoch_ms(range) AS lo, epoch_ms(range + INTERVAL 1 MONTH) AS hi
  FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH))
SELECT m.month, count(a._id) AS selected
FROM months m LEFT JOIN accounts a
  ON a.esDocument.state IN ('PUBLISHED', 'SEARCHABLE')
 AND (a.esDocument.lastModified >= m.lo OR a.esDocument.jsLastAppliedDate >= m.lo)
 AND (a.esDocument.lastModified < m.hi OR a.esDocument.jsLastAppliedDate < m.hi)
GROUP BY m.month"""
