"""Ready-made jobs of ``(spark, table_dir)`` that apply the operators of this package to stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.llm import (chat, credentials, decontamination, fingerprints, mixture, near_duplicates, quality,
                            repeated_passages, sharding, token_alignment, toxicity, url_filter)
from docreindex.session import read_table

#: listed URL rules: host and beginning of the path, and what to do with pages there
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def shared_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stretches of over 50 words that a document shares with another one."""
    return repeated_passages.repeated_passages(read_table(spark, table_dir, "documents"))


def toxic_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fitted_model(docs, labels.filter(~held_out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *toxicity.FEATURES)


def sharded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Place of every document in 24 shards that all match the mixture of sources, with equal row counts."""
    return sharding.with_shards(read_table(spark, table_dir, "documents"), keep=["doc_id", "source"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted text, to audit the round trip."""
    chats = chat.read_back(chat.formatted(conversations))
    digest = lambda parts: F.sha2(F.array_join(parts, "").cast("binary"), 256)
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        digest(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length(F.array_join("loss_texts", "")).cast("bigint").alias("loss_chars"), digest("loss_texts").alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def mixed_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix takes that aims at 150% of all words, by source weight."""
    return mixture.with_copies(read_table(spark, table_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark passages found in documents, exact or slightly edited."""
    return decontamination.contaminated(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judged_urls(read_table(spark, table_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def quality_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality statistics of every document, and whether it is kept."""
    docs = read_table(spark, table_dir, "documents")
    rules = quality.fitted_rules(docs, read_table(spark, table_dir, "labels"))
    return quality.with_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, table_dir, "documents"))


def leaked_credentials(spark: SparkSession, table_dir: str) -> DataFrame:
    """Credentials in every document, with a digest of those that fixed patterns find."""
    found = credentials.with_credentials(read_table(spark, table_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))


def compared_versions(rows: DataFrame) -> DataFrame:
    """How alike each document is to its ``edited`` text and to the next document, told from fingerprints.

    ``rows`` has ``doc_id``, ``n_chars``, ``fingerprint``, ``edited`` (a null text counts as empty) and ``next_fingerprint``.
    """
    marked = rows.select("doc_id", "n_chars", F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
                         "fingerprint", fingerprints.fingerprints("edited").alias("edited_fingerprint"), "next_fingerprint")
    return marked.select("*", fingerprints.likenesses("fingerprint", "edited_fingerprint").alias("near_edited"),
                         fingerprints.likenesses("fingerprint", "next_fingerprint").alias("near_next")).drop("next_fingerprint")


def corresponding_tokens(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in every document.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.aligned_tokens(read_table(spark, table_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                          os.path.join(folder, "piece_bpe_32k.model"))
