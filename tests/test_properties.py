"""Properties of selection, payloads, versioned and upsert writes on generated rows (made up for the tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docreindex.operators import merges
from tests import model

ACTION_SCHEMA = "_id string, id bigint, version bigint, body struct<a: bigint, b: string>"
STORED_SCHEMA = ("id bigint, version bigint, body struct<a: bigint, b: string, resumeVector: array<float>>, "
                 "indexed_at timestamp")

ids = st.one_of(st.none(), st.integers(1, 6))
versions = st.one_of(st.none(), st.integers(-1, 6))
bodies = st.tuples(st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.sampled_from(["x", "y"])))
actions_st = st.lists(st.tuples(ids, versions, bodies), max_size=14)
stored_st = st.dictionaries(st.integers(1, 6), st.tuples(st.integers(0, 5), bodies), max_size=5)

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, actions, stored):
    action_rows = [(f"{i:03d}", a_id, v, b) for i, (a_id, v, b) in enumerate(actions)]
    stored_rows = [(k, v, (b[0], b[1], None), None) for k, (v, b) in stored.items()]
    return (spark.createDataFrame(action_rows, ACTION_SCHEMA).repartition(3),
            spark.createDataFrame(stored_rows, STORED_SCHEMA), action_rows)


def _snapshot(df):
    return {r["id"]: (r["version"], r["body"]["a"], r["body"]["b"]) for r in df.collect()}


@SETTINGS
@given(actions=actions_st, stored=stored_st)
def test_versioned_merge_matches_the_rule_and_is_idempotent(spark, actions, stored):
    action_df, stored_df, rows = _frames(spark, actions, stored)
    labelled, snapshot = merges.merge_versioned(stored_df, action_df)
    expected_outcomes = model.classify([{"_id": r[0], "id": r[1], "version": r[2]} for r in rows],
                                       {k: v for k, (v, _) in stored.items()})
    assert {r["_id"]: (r["outcome"], r["reason"]) for r in labelled.collect()} == expected_outcomes
    snap = _snapshot(snapshot)
    expected = {k: (v, b[0], b[1]) for k, (v, b) in stored.items()}
    for r in rows:
        if expected_outcomes[r[0]][0] == "indexed":
            expected[r[1]] = (r[2], r[3][0], r[3][1])
    assert snap == expected
    for k, (v, _) in stored.items():
        assert snap[k][0] >= v
    again, snapshot2 = merges.merge_versioned(snapshot, action_df)
    assert all(r["outcome"] != "indexed" for r in again.collect())
    assert _snapshot(snapshot2) == snap


@SETTINGS
@given(actions=actions_st, stored=stored_st)
def test_upsert_matches_the_rule_and_keeps_stored_documents(spark, actions, stored):
    action_df, stored_df, rows = _frames(spark, actions, stored)
    snap = _snapshot(merges.merge_upsert(stored_df, action_df))
    expected = {k: (v, b[0], b[1]) for k, (v, b) in stored.items()}
    winners = model.upsert_winners([{"_id": r[0], "id": r[1], "version": r[2], "body": r[3]} for r in rows])
    for i, a in winners.items():
        old = expected.get(i)
        a_val, b_val = a["body"]
        if old is None:
            expected[i] = (a["version"], a_val, b_val)
        else:
            expected[i] = (a["version"], a_val if a_val is not None else old[1], b_val if b_val is not None else old[2])
    assert snap == expected
    assert set(stored) <= set(snap)


states_st = st.sampled_from(["PUBLISHED", "SEARCHABLE", "HIDDEN", "published", "PUBLISHED ", None])
countries_st = st.sampled_from(["US", "CA", "GB", "us", "", None])
dates_st = st.one_of(st.none(), st.integers(0, 300))
docs_st = st.lists(st.tuples(states_st, countries_st, dates_st, dates_st), min_size=1, max_size=25)
country_args = st.sampled_from(["all", "US,CA", "ROW", "ROW,US", "all,US", "US, CA", "GB"])
bounds_st = st.tuples(st.one_of(st.none(), st.integers(0, 300)), st.one_of(st.none(), st.integers(0, 300)))


@SETTINGS
@given(docs=docs_st, countries=country_args, bounds=bounds_st)
def test_selection_matches_the_rule(spark, docs, countries, bounds):
    from docreindex.operators import filters
    from docreindex.schema import accounts_schema

    rows = [(f"{i:03d}", 1, 1, {"state": s, "country": c, "lastModified": lm, "jsLastAppliedDate": js},
             None, None, None) for i, (s, c, lm, js) in enumerate(docs)]
    df = spark.createDataFrame(rows, accounts_schema())
    selection = filters.Selection.from_arguments("PUBLISHED,SEARCHABLE", countries, *bounds)
    got = {r["_id"] for r in filters.select_documents(df, selection).collect()}
    codes = None if countries == "all" else countries.split(",")
    expected = {r[0] for r in rows
                if model.selected(r[3], ["PUBLISHED", "SEARCHABLE"], codes, bounds[0], bounds[1])}
    assert got == expected


text_st = st.one_of(st.none(), st.sampled_from(["", " x ", "d1", "Ünï"]))
list_st = st.one_of(st.none(), st.lists(text_st, max_size=3))
skill_st = st.one_of(st.none(), st.fixed_dictionaries({"label": text_st,
                                                       "monthsOfExperience": st.one_of(st.none(), st.integers(0, 9))}))
label_st = st.one_of(st.none(), st.fixed_dictionaries({"label": text_st}))
attrs_st = st.one_of(st.none(), st.fixed_dictionaries({
    "skills": st.one_of(st.none(), st.lists(skill_st, max_size=3)),
    "occupations": st.one_of(st.none(), st.lists(label_st, max_size=2)),
    "certifications": st.one_of(st.none(), st.lists(label_st, max_size=2))}))
doc_st = st.fixed_dictionaries({"accountId": st.one_of(st.none(), st.integers(1, 9)), "summary": text_st,
                                "additionalInfo": text_st, "allJobDescs": list_st, "allNormalizedJobTitles": list_st,
                                "anycompany": list_st, "allAttrs": attrs_st})


@SETTINGS
@given(docs=st.lists(doc_st, min_size=1, max_size=12))
def test_payload_matches_the_rule(spark, docs):
    import json

    from docreindex.functions import payload
    from docreindex.schema import accounts_schema

    rows = [(f"{i:03d}", 1, 1, d, None, None, None) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, accounts_schema())
    got = {r["_id"]: json.loads(r["p"]) for r in df.select(
        "_id", F.to_json(payload.resume_payload(F.col("esDocument")), {"ignoreNullFields": "false"}).alias("p")
    ).collect()}
    for i, d in enumerate(docs):
        full = {"educations": None, "experiences": None, **(d["allAttrs"] or {})} if d["allAttrs"] else None
        expected = model.payload({**d, "allAttrs": full})
        assert got[f"{i:03d}"] == expected
