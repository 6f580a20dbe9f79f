"""Vector search, clustering and the title model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docreindex.jobs import vectors as jobs
from docreindex.operators import titles, vectors
from tests import model


def _usable(vec):
    return (vec is not None and len(vec) == 64 and all(model.finite(x) for x in vec) and any(x != 0 for x in vec))


@pytest.fixture(scope="module")
def exact_sf001(spark, sf001):
    return jobs.similar_resumes_exact(spark, sf001).collect()


def test_exact_neighbours_match_brute_force(sf001, exact_sf001):
    docs = [(r["id"], np.array(r["body"]["resumeVector"], dtype=np.float64))
            for r in model.rows(sf001, "index_docs") if _usable(r["body"]["resumeVector"])]
    ids = np.array([i for i, _ in docs])
    m = np.stack([v / np.linalg.norm(v) for _, v in docs])
    sims = m @ m.T
    expected = {}
    for row, i in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != row), key=lambda j: (-round(sims[row, j], 12), ids[j]))
        for rank, j in enumerate(order[:5], 1):
            expected[(int(i), rank)] = (int(ids[j]), sims[row, j])
    got = {(r["id"], r["rank"]): (r["neighbor_id"], r["similarity"]) for r in exact_sf001}
    assert set(got) == set(expected)
    for key, (neighbour, sim) in expected.items():
        assert math.isclose(got[key][1], sim, abs_tol=1e-9)
        assert got[key][0] == neighbour or math.isclose(got[key][1], sim, abs_tol=1e-12)


def test_exact_neighbours_do_not_depend_on_block_size(spark, sf001, exact_sf001):
    vecs = vectors.stored_vectors(spark.read.parquet(f"{sf001}/index_docs.parquet"))
    small = {(r["id"], r["rank"], r["neighbor_id"]) for r in vectors.exact_neighbors(vecs, 5, block_rows=37).collect()}
    assert small == {(r["id"], r["rank"], r["neighbor_id"]) for r in exact_sf001}


def test_approximate_neighbours_keep_nine_in_ten(spark, sf001, exact_sf001):
    exact = {(r["id"], r["neighbor_id"]) for r in exact_sf001}
    vecs = vectors.stored_vectors(spark.read.parquet(f"{sf001}/index_docs.parquet"))
    # the job's settings, and the cell search forced by a small block size
    for approx in (jobs.similar_resumes_approx(spark, sf001).collect(),
                   vectors.approx_neighbors(vecs, 5, cells=100).collect()):
        assert sum((r["id"], r["neighbor_id"]) in exact for r in approx) / len(approx) >= 0.9
        assert all(1 <= r["rank"] <= 5 and r["id"] != r["neighbor_id"] for r in approx)


def test_clusters_cover_every_stored_document(spark, sf001):
    got = {r["id"]: r["cluster"] for r in jobs.resume_vector_clusters(spark, sf001).collect()}
    rows = model.rows(sf001, "index_docs")
    assert set(got) == {r["id"] for r in rows}
    for r in rows:
        assert (got[r["id"]] is None) == (not _usable(r["body"]["resumeVector"]))


def test_title_model_learns_a_clear_signal(spark):
    # made-up documents whose single skill names their title
    rows = []
    for i in range(400):
        title = ["nurse", "welder", "cashier", "analyst"][i % 4]
        skill = {"nurse": "triage", "welder": "tig", "cashier": "till", "analyst": "sql"}[title]
        rows.append((f"{i:04d}", [skill, "teamwork"], title, i % 5 == 0))
    examples = spark.createDataFrame(rows, "_id string, skills array<string>, title string, held_out boolean")
    fitted = titles.fit_title_model(examples)
    assert fitted.held_out_accuracy == 1.0
    predictions = titles.predict_titles(fitted.model, examples.withColumn("title", F.lit(None).cast("string")))
    assert predictions.count() == 400


def test_title_job_predicts_every_document(spark, sf001):
    got = jobs.title_from_skills_model(spark, sf001).collect()
    assert len(got) == sum(1 for r in model.rows(sf001, "accounts") if r["esDocument"])
    assert all(r["predicted_title"] is not None for r in got)


def test_exact_search_stays_exact_when_cells_are_pruned(spark):
    # made-up vectors: tight clusters plus a few scattered ones, searched with a single probe
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 64))
    rows = []
    for i in range(240):
        base = centres[i % 4] if i < 220 else rng.normal(size=64)
        rows.append((i + 1, [float(x) for x in base + rng.normal(scale=0.05, size=64)]))
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {(r["id"], r["rank"]): r["neighbor_id"] for r in vectors.exact_neighbors(df, 5, cells=8, probes=1).collect()}
    ids = np.array([r[0] for r in rows])
    m = np.stack([np.array(v) / np.linalg.norm(v) for _, v in rows])
    sims = m @ m.T
    expected = {}
    for a in range(len(ids)):
        order = sorted((b for b in range(len(ids)) if b != a), key=lambda b: (-sims[a, b], ids[b]))[:5]
        for rank, b in enumerate(order, 1):
            expected[(int(ids[a]), rank)] = int(ids[b])
    assert got == expected


def test_a_vector_moves_no_more_often_in_larger_tables(spark):
    # made-up one-number vectors
    df = spark.range(40_000).select("id", F.array(F.col("id").cast("double")).alias("vector"))
    for n in (20_000, 40_000, 1_000_000):
        moved = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in vectors.dealt_blocks(df, n).collect()])
        assert len(moved) == 40_000 and set(moved) == set(range(40_000))
        pairs = vectors.paired_blocks(df, n)
        assert pairs.rdd.getNumPartitions() == pairs.count() == 8 * 8
        # both sides of the pairs read the same dealt vectors
        assert pairs._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 1


def test_exact_search_meets_every_block_of_every_share(spark):
    # made-up vectors, enough for three shares of several blocks
    rng = np.random.default_rng(5)
    m = rng.normal(size=(2100, 8))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(m)], "id long, vector array<double>")
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    sims = m @ m.T
    np.fill_diagonal(sims, -np.inf)
    expected = np.argsort(-sims, axis=1)[:, :3]
    got = {(r["id"], r["rank"]): r["neighbor_id"] for r in vectors.exact_neighbors(df, 3, block_rows=150).collect()}
    assert got == {(i, rank + 1): expected[i, rank] for i in range(len(m)) for rank in range(3)}


def test_equal_vectors_are_ranked_by_id(spark):
    # made up: many copies of two opposite vectors, and one of a third kind
    rows = [(i, [1.0, 0.0] if i % 2 else [-1.0, 0.0]) for i in range(3000)] + [(9000, [0.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    for found in (vectors.exact_neighbors(df, 3, cells=2, probes=1), vectors.approx_neighbors(df, 3, cells=2, probes=2)):
        near = {(r["id"], r["rank"]): r["neighbor_id"] for r in found.collect()}
        assert len(near) == 3 * len(rows)
        assert [near[2001, i] for i in (1, 2, 3)] == [1, 3, 5] and [near[2, i] for i in (1, 2, 3)] == [0, 4, 6]
        assert [near[9000, i] for i in (1, 2, 3)] == [0, 1, 2]
    assert vectors.exact_neighbors(df.limit(1)).isEmpty() and vectors.approx_neighbors(df.limit(0)).isEmpty()
