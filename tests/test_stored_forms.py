"""Jobs over tables stored as folders of part files, and other forms that stored data and replies take."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from docreindex.jobs import stream
from docreindex import session
from docreindex.operators import filters, index_checks
from docreindex.session import read_table
from docreindex.sources.export import parse_export_lines


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The smallest feed and index, the feed written as a folder of several part files."""
    root = tmp_path_factory.mktemp("tables")
    small = f"{data_root}/sf0.001"
    read_table(spark, small, "account_changes").repartition(4).write.parquet(f"{root}/account_changes.parquet")
    read_table(spark, small, "index_docs").write.parquet(f"{root}/index_docs.parquet")
    return small, str(root)


@pytest.mark.parametrize("job", [stream.change_feed_dedup, stream.changes_per_hour_stream,
                                 stream.debounced_reindex_triggers, stream.apply_account_changes_stream])
def test_feed_in_a_folder_gives_the_same_result(spark, folder_tables, job):
    single, folder = (sorted(map(repr, job(spark, t).collect())) for t in folder_tables)
    assert single and single == folder


def test_a_missing_feed_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        stream.change_feed_dedup(spark, str(tmp_path))


def test_snapshots_with_different_fields_are_compared_by_value(spark):
    before = spark.createDataFrame([(1, 1, ("a",)), (2, 1, ("b",))], "id int, version int, body struct<x: string>")
    after = spark.createDataFrame([(1, 1, ("a", None)), (2, 1, ("b", "new"))], "id int, version int, body struct<x: string, y: string>")
    assert [(r["id"], r["change"]) for r in index_checks.snapshot_diff(before, after).collect()] == [(2, "replaced")]


def test_bounds_with_an_offset_are_converted(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 1, 1, h, tzinfo=dt.timezone.utc),) for h in range(6)], "lastModifiedDate timestamp")
    assert filters.filter_modified_between(rows, "2026-01-01T04:00:00+02:00", None).count() == 4


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert session.read_or_none(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception):
        session.read_or_none(spark, str(tmp_path)).count()


# export lines made up to be odd: text after the object, another key before the id, ids of other types
@pytest.mark.parametrize("line, reason", [
    ('{"_id":{"$oid":"a"},"accountId":1} ', None),
    ('{"_id":{"$oid":"a"},"accountId":1} x', "not a JSON object"),
    ('{"_id":{"$oid":"a"},"accountId":1}{"b":2}', "not a JSON object"),
    ('{"_id":{"$oid":"a"},"accountId":1},{"b":2}', "not a JSON object"),
    ('{"_id":{"$oid":"a"},"accountId":1}] x', "not a JSON object"),
    ('{"_id":{"k":1, "$oid": "a"},"accountId":1}', None),
    ('{"_id":{"$oid":5},"accountId":1}', "bad _id"),
    ('{"_id":"a","accountId":1}', "bad _id"),
    ('{"accountId":1}', "bad _id"),
])
def test_export_lines_must_be_one_object_with_a_text_id(spark, line, reason):
    row, = parse_export_lines(spark.createDataFrame([(line,)], "line string")).collect()
    assert row["reason"] == reason and (reason or row["_id"] == "a")
