"""Physical-plan properties: pushdown, pruning, and where Python runs."""

from __future__ import annotations

import re

import pytest

from docreindex.jobs import documents, feed, index, selection, writes
from docreindex.operators.merges import upsert_winners
from docreindex.plans.reindex import versioned_actions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", autouse=True)
def long_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_selection_reaches_the_scan(spark, sf001):
    plan = _plan(selection.filter_state(spark, sf001))
    assert "PushedFilters: [In(esDocument.state, [PUBLISHED,SEARCHABLE])]" in plan
    window = _plan(selection.filter_active_window(spark, sf001))
    assert "Or(GreaterThanOrEqual(esDocument.lastModified,1609459200000)" in window


def test_indexed_bodies_never_read_the_dropped_fields(spark, sf001):
    for df in (documents.drop_unindexed_fields(spark, sf001), documents.index_actions(spark, sf001),
               documents.upsert_envelope(spark, sf001)):
        schemas = re.findall(r"ReadSchema: (struct<.*?>)(?:\s|$)", _plan(df))
        assert schemas and all("allJobDescs" not in s and "allNormalizedJobTitles" not in s for s in schemas)


def test_projections_read_only_what_they_need(spark, sf001):
    schemas = re.findall(r"ReadSchema: (struct<.*?>)(?:\s|$)", _plan(writes.classify_outcomes(spark, sf001)))
    assert schemas and all("esDocument" not in s for s in schemas)


@pytest.mark.parametrize("job", [selection.selection_breakdown, documents.resume_payload, writes.classify_outcomes,
                                 feed.version_regressions, index.skill_frequencies, index.document_quality_profile])
def test_no_python_in_column_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_ordered_feed_work_has_no_global_window(spark, sf001):
    plan = _plan(feed.version_regressions(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows)
    # windows run per (account, range partition) over the written, range-tagged rows
    assert all("_part" in spec and "accountId" in spec for spec in windows)


def test_write_classification_reads_keys_only(spark, sf001):
    from docreindex.jobs import common
    from docreindex.operators import filters, merges
    from docreindex.plans import reindex

    selected = filters.select_documents(common.accounts(spark, sf001), common.standard_selection())
    labelled = merges.classify_keys(reindex.versioned_actions(selected), spark.read.parquet(f"{sf001}/index_docs.parquet"))
    schemas = re.findall(r"ReadSchema: (struct<.*?>)(?:\s|$)", _plan(labelled))
    assert schemas and all("summary" not in s and "allAttrs" not in s and "body" not in s for s in schemas)


def test_winners_are_picked_without_their_bodies(spark, sf001):
    actions = versioned_actions(spark.read.parquet(f"{sf001}/accounts.parquet"))
    plan = upsert_winners(actions)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("body" in line or "esDocument" in line for line in aggregates)
