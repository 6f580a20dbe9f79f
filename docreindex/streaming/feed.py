"""Streaming jobs over the change feed.

Every job reads the feed with ``readStream``, keeps its progress in a
checkpoint folder (a restart resumes where it stopped: nothing is lost and no
micro-batch is applied twice), and writes idempotently: a micro-batch that is
re-run after a failure overwrites the output it wrote the first time.

* :func:`capture_changes` — drops redelivered events (state keyed by
  ``change_id``; no watermark, so an event is kept however late it arrives)
  and appends the rest to an events table, one folder per micro-batch.
* :func:`changes_per_hour` — a stateful streaming count per UTC hour and
  operation; the state is one counter per (hour, operation), so it grows with
  the time span and not with the number of events.
* :func:`apply_changes_to_index` — keeps an index snapshot current with
  versioned writes; each micro-batch appends its usable changes to a table.

For large feeds configure the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so the de-duplication state
lives on executor disk rather than in memory.
"""

from __future__ import annotations

import logging
import uuid
from fnmatch import fnmatch
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docreindex.operators.merges import apply_versioned
from docreindex.schema import UNINDEXED_FIELDS
from docreindex.session import read_or_none

log = logging.getLogger("docreindex")


def read_feed(spark: SparkSession, folder: str, name_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed stored as Parquet files in ``folder`` (optionally only names matching ``name_glob``).

    A name may also be that of a sub-folder of part files.  A name that matches nothing raises.
    """
    pattern = f"{folder.rstrip('/')}/{name_glob}" if name_glob else folder
    stored = spark.read.parquet(pattern)
    reader = spark.readStream.schema(stored.schema)
    if name_glob and all(fnmatch(unquote(f).rsplit("/", 1)[-1], name_glob) for f in stored.inputFiles()):
        reader = reader.option("pathGlobFilter", name_glob)
    else:
        folder = pattern
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _run(spark: SparkSession, query_writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a stream to the end of the available input, resuming from ``checkpoint``.

    ``state_partitions`` sets how many partitions the stream's state is spread
    over when the checkpoint is new (Spark keeps that number for restarts); the
    session's setting is restored once the query has started.
    """
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    if state_partitions:
        spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


FEED_COLUMNS = ("change_id", "accountId", "op", "version", "cluster_time", "ingested_at", "esDocument")


def capture_changes(feed: DataFrame, events_path: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Drop redelivered events and append the rest to ``events_path`` (one folder per micro-batch)."""
    unique = feed.select(*FEED_COLUMNS).dropDuplicates(["change_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{events_path}/batch={batch_id}")

    _run(feed.sparkSession, unique.writeStream.foreachBatch(write), checkpoint, state_partitions)


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path).drop("batch")


def changes_per_hour(feed: DataFrame, result_path: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Distinct events per UTC hour of event time and operation, however late they arrive."""
    counts = (feed.select("change_id", "op", "cluster_time").dropDuplicates(["change_id"])
              .groupBy(F.window("cluster_time", "1 hour").start.alias("window_start"), "op")
              .agg(F.count(F.lit(1)).alias("changes")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    _run(feed.sparkSession, counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint,
         state_partitions)


# ---- keeping an index current --------------------------------------------------

_CHANGE = ["version", "cluster_time", "change_id"]


def apply_changes_to_index(feed: DataFrame, root: str, state_partitions: int | None = None) -> None:
    """Collect from the feed the external-versioned writes that keep an index current.

    Deletes, events without a version and events without a post-image change nothing (deletes are counted per
    micro-batch).  The others are appended to the Parquet table ``<root>/changes``, each micro-batch in a folder of its
    own that a re-run overwrites; :func:`current_snapshot` applies them.
    """
    spark = feed.sparkSession
    doc_type = feed.schema["esDocument"].dataType
    kept = StructType([f for f in doc_type.fields if f.name not in UNINDEXED_FIELDS])
    unique = feed.select(*FEED_COLUMNS).dropDuplicates(["change_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"feed-batch-{batch_id}-{uuid.uuid4().hex[:8]}")
        body = F.struct(*[F.col("esDocument")[f.name].alias(f.name) for f in kept.fields])
        batch.observe(seen, F.count_if(F.col("op") == "delete").alias("deletes")).filter(
            (F.col("op") != "delete") & F.col("version").isNotNull() & F.col("esDocument").isNotNull()).select(
            F.col("accountId").alias("id"), "version", body.alias("body"), "cluster_time", "change_id",
        ).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        deletes = int(seen.get["deletes"])
        spark.createDataFrame([(batch_id, deletes)], "batch_id bigint, ignored_deletes bigint") \
            .write.mode("overwrite").parquet(f"{root}/metrics/batch={batch_id}")
        log.info("feed batch %d written; %d delete event(s) ignored", batch_id, deletes)

    _run(spark, unique.writeStream.foreachBatch(write), f"{root}/checkpoint", state_partitions)


def current_snapshot(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """The stored index with the collected changes applied: ``(id, version, body)``, vector inside the body.

    Per account the change with the highest version counts, then the later ``cluster_time``, then the larger
    ``change_id``; it replaces the stored document when there is none or its version is higher.  A maximum does not
    depend on arrival order, batch boundaries or restarts.  Winners are picked on keys; only their bodies are joined.
    """
    changes = read_or_none(spark, f"{root}/changes")
    if changes is None:
        return stored.select("id", "version", "body")
    latest = changes.groupBy("id").agg(F.max(F.struct(*_CHANGE)).alias("latest"))
    before = stored.select("id", F.col("version").alias("stored_version"))
    newer = latest.join(before, "id", "left").filter("stored_version is null or latest.version > stored_version")
    winners = changes.join(newer.select("id", "latest.change_id"), ["id", "change_id"], "left_semi")
    return apply_versioned(stored, winners.select("id", "version", "body")).select("id", "version", "body")


def ignored_deletes(spark: SparkSession, root: str) -> int:
    metrics = read_or_none(spark, f"{root}/metrics")
    return 0 if metrics is None else int(metrics.agg(F.sum("ignored_deletes")).first()[0] or 0)
