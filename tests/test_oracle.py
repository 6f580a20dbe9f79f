"""Every job that has SQL that states the result matches DuckDB over the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from tests.compare import diff, duck, multiset, spark_rows

import docreindex.jobs as jobs_pkg


def _pairs():
    found = []
    for info in pkgutil.iter_modules(jobs_pkg.__path__):
        module = importlib.import_module(f"docreindex.jobs.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=name))
    return found


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job,sql", PAIRS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_the_sql_statement(spark, request, folder, job, sql):
    table_dir = request.getfixturevalue(folder)
    names, expected = duck(table_dir, sql)
    got_df = job(spark, table_dir)
    assert sorted(got_df.columns) == sorted(names)
    expected_set, got_set = multiset(expected), multiset(spark_rows(got_df, names))
    assert got_set == expected_set, diff(expected_set, got_set)
