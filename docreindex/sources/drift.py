"""Profile of the fields and value types in a JSON-lines export.

A fixed schema silently loses fields it does not know and values of another
type.  The profile lists every path that occurs with each of its types, so
such losses show before a load.
"""

from __future__ import annotations

import json
from collections import Counter
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from docreindex.schema import document_schema

BOM = "﻿"


class _Members(list):
    """The members of a JSON object as pairs, repeated keys included."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parse(text: str):
    # numbers are only named, never computed, so their size does not matter
    return json.loads(text, object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0,
                      parse_constant=_refuse)


def _type_name(value) -> str:
    if isinstance(value, _Members):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "string" if isinstance(value, str) else "number"


def value_paths(line: str | None) -> set[tuple[str, str]]:
    """The distinct ``(path, type)`` pairs inside a line; none unless it is one complete JSON object."""
    try:
        root = _parse((line or "").removeprefix(BOM).strip())
    except (ValueError, RecursionError):
        return set()
    if not isinstance(root, _Members):
        return set()
    found, open_values = set(), [("", root)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, _Members):
            inner = [(key if value is root else f"{path}.{key}", v) for key, v in value]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for where, v in inner:
            found.add((where, _type_name(v)))
            if isinstance(v, list):
                open_values.append((where, v))
    return found


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rb in batches:
        counts = Counter(pair for line in rb.column(0) for pair in value_paths(line.as_py()))
        # a lone surrogate escape in a key has no UTF-8 form; it becomes a question mark
        paths = [path.encode("utf-8", "replace").decode() for path, _ in counts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array([t for _, t in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], names=["path", "type", "lines"])


def schema_paths(dtype: DataType, path: str) -> list[tuple[str, str]]:
    """``(path, type)`` of everything that a value of ``dtype`` at ``path`` may hold, nulls aside."""
    if isinstance(dtype, StructType):
        return [(path, "object")] + [p for f in dtype.fields for p in schema_paths(f.dataType, f"{path}.{f.name}")]
    if isinstance(dtype, ArrayType):
        return [(path, "array")] + schema_paths(dtype.elementType, f"{path}[]")
    return [(path, "string" if isinstance(dtype, StringType)
             else "boolean" if isinstance(dtype, BooleanType) else "number")]


def expected_paths() -> set[tuple[str, str]]:
    """Every path and type that the export's fixed schema reads; a null fits each of its paths."""
    known = {("_id", "object"), ("_id.$oid", "string"), ("accountId", "number"), ("accountId", "object"),
             ("accountId.$numberLong", "string"), ("version", "number"),
             *schema_paths(document_schema(), "esDocument")}
    return known | {(path, "null") for path, _ in known}


def schema_drift(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(path, type, lines, expected)`` for every path and type in the export.

    Lines that are not one complete JSON object (or nest deeper than the parser
    goes) are ignored.  Each task sends one count per path and type.
    """
    counts = lines.select(line_col).mapInArrow(_count_paths, "path string, type string, lines bigint") \
        .groupBy("path", "type").agg(F.sum("lines").alias("lines"))
    known = lines.sparkSession.createDataFrame(sorted(expected_paths()), "path string, type string") \
        .withColumn("expected", F.lit(True))
    return counts.join(known, ["path", "type"], "left").withColumn("expected", F.coalesce("expected", F.lit(False)))
