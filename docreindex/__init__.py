"""Spark-native reindexing of nested résumé documents.

The package reads account documents, selects them by state, country and
activity window, normalises their nested résumé data with built-in column
expressions, optionally adds embedding vectors from a caller-supplied encoder,
and writes them to a keyed index snapshot with versioned, strict, upsert or
dry-run semantics, reporting which documents were indexed, stale or rejected.

Layout:

* ``sources``   – typed and inferred scans, the JSON-lines export loader.
* ``functions`` – ``Column -> Column`` builders (defaults, payloads, JSON).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (filters,
  projections, batching, embedding, outcomes, merges, the index log, sinks,
  feed analysis, vector search).
* ``plans``     – end-to-end reindex runs and run-request handling.
* ``streaming`` – Structured Streaming jobs over the change feed.
* ``jobs``      – ready-made jobs of ``(spark, table_dir)`` over stored tables.
* ``run``       – a command-line runner for one job.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the functions that run on executors (encoders, bulk clients, stateful
# stream handlers) by value, so workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
