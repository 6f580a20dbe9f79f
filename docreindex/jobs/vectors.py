"""Jobs over the stored document vectors: similar résumés and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docreindex.jobs import common
from docreindex.operators import vectors


def _vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    return vectors.stored_vectors(common.table(spark, table_dir, "index_docs"))


def similar_resumes_exact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five most similar other résumés of each embedded résumé (cosine, ties to the smaller id)."""
    return vectors.exact_neighbors(_vectors(spark, table_dir), k=5)


def similar_resumes_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """About the five most similar résumés, searching as many k-means cells as nine in ten true neighbours need."""
    return vectors.approx_neighbors(_vectors(spark, table_dir), k=5)


def resume_vector_clusters(spark: SparkSession, table_dir: str, cells: int = 12) -> DataFrame:
    """Every stored document with the k-means cluster of its vector (null without a usable one)."""
    return vectors.assign_clusters(common.table(spark, table_dir, "index_docs"), cells)


def title_from_skills_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted job title of every document, from a model trained on documents that carry titles.

    The held-out accuracy (and that of always guessing the most common title)
    is logged; ``held_out`` marks the documents kept out of training.
    """
    import logging

    from docreindex.operators import titles

    examples = titles.title_examples(common.accounts(spark, table_dir))
    fitted = titles.fit_title_model(examples)
    logging.getLogger("docreindex").info("title model: held-out accuracy %s (most common title %s)",
                                         fitted.held_out_accuracy, fitted.majority_accuracy)
    return titles.predict_titles(fitted.model, examples)
