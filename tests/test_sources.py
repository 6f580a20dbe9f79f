"""Typed and inferred scans, and conforming an inferred document to the canonical shape."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docreindex.functions import payload
from docreindex.schema import accounts_schema
from docreindex.sources.export import parse_export_lines
from docreindex.sources.scan import conform_documents, scan_inferred, scan_typed


def _write_lines(path, docs):
    path.write_text("\n".join(json.dumps(d) for d in docs) + "\n")


def test_typed_scan_takes_json_schema_text(spark, tmp_path):
    # made-up documents
    _write_lines(tmp_path / "a.json", [{"_id": "a", "accountId": 1, "version": 2,
                                        "esDocument": {"accountId": 1, "state": "PUBLISHED"}}])
    schema_text = accounts_schema().json()
    df = scan_typed(spark, schema_text, str(tmp_path / "a.json"), "json")
    assert df.schema == accounts_schema()
    row = df.first()
    assert row["esDocument"]["state"] == "PUBLISHED" and row["esDocument"]["allAttrs"] is None


def test_inferred_scan_is_conformed_before_use(spark, tmp_path):
    # made-up documents: one lacks allAttrs entirely, one carries an unknown field
    _write_lines(tmp_path / "b.json", [
        {"_id": "a", "accountId": 1, "version": 2, "esDocument": {"accountId": 1, "summary": "s"}},
        {"_id": "b", "accountId": 2, "version": 3, "extra": True,
         "esDocument": {"accountId": 2, "allAttrs": {"skills": [{"label": "sql"}]}}},
    ])
    raw = scan_inferred(spark, str(tmp_path / "b.json"), "json")
    conformed = conform_documents(raw)
    got = {r["_id"]: json.loads(r["p"]) for r in conformed.select(
        "_id", F.to_json(payload.resume_payload(F.col("esDocument"))).alias("p")).collect()}
    assert got["a"]["summary"] == "s" and got["a"]["skills"] == []
    assert got["b"]["skills"] == [{"label": "sql", "monthsOfExperience": 0}]
    assert "extra" in conformed.columns


def test_nested_values_of_another_type_become_null(spark):
    # made-up line with misfits at every depth
    line = ('{"_id":{"$oid":"a"},"accountId":1,"version":2,"esDocument":{"summary":5,"state":true,"country":{"x":1},'
            '"locale":"en","lastModified":"7","anycompany":["a",4,null],"allJobDescs":"x","allAttrs":{"occupations":{},'
            '"skills":[5,{"label":"a","monthsOfExperience":"x"},{"label":3,"monthsOfExperience":4}]}}}')
    row = parse_export_lines(spark.createDataFrame([(line,)], "line string")).first()
    got = row["esDocument"].asDict(recursive=True)
    assert row["reason"] is None and got["allAttrs"]["skills"] == [
        None, {"label": "a", "monthsOfExperience": None}, {"label": None, "monthsOfExperience": 4}]
    assert {k: v for k, v in got.items() if v is not None and k != "allAttrs"} == {
        "locale": "en", "anycompany": ["a", None, None]}
