"""Selection of account documents by state, country and activity dates.

All predicates are plain Column expressions placed directly on the scan, so
Catalyst pushes them to the Parquet reader as nested-field filters.  Arguments
arrive as typed by a user: comma lists are split without trimming, and the
country list knows two sentinels, ``all`` (no filter) and ``ROW`` (rest of the
world: everything but the home country).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOME_COUNTRY = "US"
ALL_COUNTRIES = "all"
REST_OF_WORLD = "ROW"

STATE = "esDocument.state"
COUNTRY = "esDocument.country"
LAST_MODIFIED = "esDocument.lastModified"
LAST_APPLIED = "esDocument.jsLastAppliedDate"


def split_list(argument: str | None) -> list[str] | None:
    """Split a comma list exactly as typed: no trimming, repeats and empty entries kept."""
    return None if argument is None else argument.split(",")


def country_list(argument: str | None) -> list[str] | None:
    """Country argument as a list, or ``None`` (no filter) when it is exactly ``all``."""
    if argument is None or argument == ALL_COUNTRIES:
        return None
    return split_list(argument)


def _as_list(value: str | list[str] | None) -> list[str] | None:
    return split_list(value) if isinstance(value, str) else value


# ---- predicates ------------------------------------------------------------


def state_predicate(states: str | list[str], column: str = STATE) -> Column:
    return F.col(column).isin(_as_list(states))


def rest_of_world_predicate(column: str = COUNTRY, home: str = HOME_COUNTRY) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != F.lit(home))


def country_predicate(countries: str | list[str] | None, column: str = COUNTRY,
                      home: str = HOME_COUNTRY) -> Column | None:
    """``None`` when no country filter applies; ``ROW`` overrides the rest of the list."""
    codes = country_list(countries) if isinstance(countries, str) else countries
    if codes is None:
        return None
    if REST_OF_WORLD in codes:
        return rest_of_world_predicate(column, home)
    return F.col(column).isin(codes)


def active_from_predicate(lower: int, first: str = LAST_MODIFIED, second: str = LAST_APPLIED) -> Column:
    """Either date at or after ``lower``; a null date cannot satisfy the bound."""
    return (F.col(first) >= F.lit(lower)) | (F.col(second) >= F.lit(lower))


def active_to_predicate(upper: int, first: str = LAST_MODIFIED, second: str = LAST_APPLIED) -> Column:
    """Either date strictly before ``upper``."""
    return (F.col(first) < F.lit(upper)) | (F.col(second) < F.lit(upper))


def active_window_predicate(lower: int | None, upper: int | None,
                            first: str = LAST_MODIFIED, second: str = LAST_APPLIED) -> Column | None:
    """Both bounds, each possibly met by a different date (an interval-overlap test).

    Kept in the ``OR`` form rather than ``greatest``/``least`` so each half
    reaches the Parquet reader as a pushed filter.
    """
    parts = []
    if lower is not None:
        parts.append(active_from_predicate(lower, first, second))
    if upper is not None:
        parts.append(active_to_predicate(upper, first, second))
    return reduce(lambda a, b: a & b, parts) if parts else None


def _apply(df: DataFrame, predicate: Column | None) -> DataFrame:
    return df if predicate is None else df.filter(predicate)


# ---- first entry point -----------------------------------------------------


def filter_state(df: DataFrame, states: str | list[str]) -> DataFrame:
    """Keep documents whose nested state is listed exactly; there is no wildcard."""
    return df.filter(state_predicate(states))


def filter_country(df: DataFrame, countries: str | list[str] | None) -> DataFrame:
    """Keep listed countries; exactly ``all`` disables the filter, ``ROW`` means rest of world."""
    return _apply(df, country_predicate(countries))


def filter_rest_of_world(df: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Keep documents with a non-null country other than the home country."""
    return df.filter(rest_of_world_predicate(home=home))


def filter_active_from(df: DataFrame, lower: int) -> DataFrame:
    return df.filter(active_from_predicate(lower))


def filter_active_to(df: DataFrame, upper: int) -> DataFrame:
    return df.filter(active_to_predicate(upper))


def filter_active_window(df: DataFrame, lower: int | None, upper: int | None) -> DataFrame:
    return _apply(df, active_window_predicate(lower, upper))


@dataclass(frozen=True)
class Selection:
    """The first entry point's selection arguments."""

    states: list[str]
    countries: list[str] | None = None
    from_ms: int | None = None
    to_ms: int | None = None

    @classmethod
    def from_arguments(cls, states: str, countries: str | None, from_date=None, to_date=None) -> "Selection":
        return cls(split_list(states), country_list(countries),
                   None if from_date is None else int(from_date),
                   None if to_date is None else int(to_date))

    def predicate(self) -> Column:
        parts = [state_predicate(self.states), country_predicate(self.countries),
                 active_window_predicate(self.from_ms, self.to_ms)]
        return reduce(lambda a, b: a & b, [p for p in parts if p is not None])


def select_documents(df: DataFrame, selection: Selection) -> DataFrame:
    """State, country and activity window together, as one pushed-down filter."""
    return df.filter(selection.predicate())


# ---- second entry point ----------------------------------------------------


def filter_flat_state_country(df: DataFrame, states: str | list[str],
                              countries: str | list[str] | None) -> DataFrame:
    """Top-level state and country both listed; no sentinels, no list means no country filter."""
    predicate = F.col("state").isin(_as_list(states))
    codes = _as_list(countries)
    if codes:
        predicate = predicate & F.col("country").isin(codes)
    return df.filter(predicate)


def _utc_instant(bound: str | dt.datetime) -> dt.datetime:
    """The bound as an instant; one without an offset is in UTC."""
    if not isinstance(bound, dt.datetime):
        bound = dt.datetime.fromisoformat(bound.strip())
    return bound.astimezone(dt.timezone.utc) if bound.tzinfo else bound.replace(tzinfo=dt.timezone.utc)


def modified_between_predicate(lower: str | None, upper: str | None,
                               column: str = "lastModifiedDate") -> Column | None:
    """Modification timestamp within inclusive UTC bounds; a null or empty bound is skipped."""
    parts = []
    if lower not in (None, ""):
        parts.append(F.col(column) >= F.lit(_utc_instant(lower)))
    if upper not in (None, ""):
        parts.append(F.col(column) <= F.lit(_utc_instant(upper)))
    return reduce(lambda a, b: a & b, parts) if parts else None


def filter_modified_between(df: DataFrame, lower: str | None, upper: str | None,
                            column: str = "lastModifiedDate") -> DataFrame:
    """Keep rows that :func:`modified_between_predicate` accepts."""
    return _apply(df, modified_between_predicate(lower, upper, column))


# ---- both entry points -------------------------------------------------------


def entry_point_differences(df: DataFrame, states: str, countries: str, from_ms: int, to_ms: int,
                            from_date: str, to_date: str) -> DataFrame:
    """Documents that exactly one entry point selects, and which conditions disagree.

    The first judges the nested state, country and activity dates, the second
    their flat copies and the modification time.  A null meets no condition.
    """
    def met(predicate: Column) -> Column:
        return F.coalesce(predicate, F.lit(False))

    listed = split_list(countries)
    first = {"state": met(state_predicate(states)), "country": met(F.col(COUNTRY).isin(listed)),
             "date": met(active_window_predicate(from_ms, to_ms))}
    second = {"state": met(state_predicate(states, "state")), "country": met(F.col("country").isin(listed)),
              "date": met(modified_between_predicate(from_date, to_date))}
    by_first, by_second = (reduce(lambda a, b: a & b, side.values()) for side in (first, second))
    return df.filter(by_first != by_second).select(
        "_id", "accountId", F.when(by_first, F.lit("first")).otherwise(F.lit("second")).alias("selected_by"),
        *[(first[k] != second[k]).alias(f"{k}_differs") for k in first])
