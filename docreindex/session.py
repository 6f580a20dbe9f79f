"""Session-level helpers: where intermediate tables live, and how they are written.

Every job that must not recompute an external call or that needs a stable
snapshot writes a table under the shared folder named by the session setting
``spark.checkpoint.dir``.  Only a local-mode session (tests, a laptop) gets a
private folder when that setting is absent; a cluster session must name a
shared folder, because a machine-local one would not be visible to executors
that replace a lost one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, read from the session."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; name a shared folder visible to all executors"
            )
        root = tempfile.mkdtemp(prefix="docreindex-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(_CHECKPOINT_KEY, root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path for a table written by this run."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return a reader over what was written.

    Cuts the lineage so that later actions never re-run the plan (and never
    repeat an external call inside it); survives executor loss because the
    table sits in the shared folder rather than in executor memory.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def materialize_observed(df: DataFrame, name: str, metrics: dict,
                         path: str | None = None) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, also returning aggregate ``metrics`` observed during the write.

    The metrics (named Column aggregates) are computed in the same pass that
    writes the table, from successful tasks only, so totals need no second read.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    seen = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    df.observe(seen, *[c.alias(k) for k, c in metrics.items()]).write.mode("errorifexists").parquet(target)
    values = seen.get
    return spark.read.parquet(target), {k: values[k] for k in metrics}


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        # a missing or still empty folder; anything else means that a written table cannot be read
        if problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``table_dir``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")
