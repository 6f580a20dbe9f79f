"""The corpus pipeline over stored tables: what each stage must and must not drop."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from docreindex.llm import decontamination, near_duplicates
from docreindex.session import materialize, read_table


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
        if name == "near duplicates":
            groups = near_duplicates.near_duplicate_groups(docs)
            assert groups.filter("component_id <> doc_id").isEmpty()
    assert counts[0] > counts[1] > counts[2] > counts[3]
    assert decontamination.contaminated(docs, read_table(spark, sf001, "benchmark")).isEmpty()
    shards = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    sizes = shards.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0]
    assert sizes <= 1 and shards.count() == counts[-1]
