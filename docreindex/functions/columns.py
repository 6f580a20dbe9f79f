"""Generic Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def length_or_zero(array: Column) -> Column:
    """Array size with a null array counted as 0, whatever ``size(NULL)`` returns in the session."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))


def empty_if_null(array: Column, element_ddl: str) -> Column:
    """Replace a null array by an empty, correctly typed one."""
    return F.coalesce(array, F.array().cast(f"array<{element_ddl}>"))


def json_text(value: Column) -> Column:
    """JSON text that keeps every field, writing nulls as ``null``."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def struct_without(value: Column, dtype: StructType, dropped: tuple[str, ...]) -> Column:
    """``value`` minus the ``dropped`` fields, null when ``value`` is null.

    Rebuilds the struct from the kept fields instead of ``dropFields`` so the
    dropped fields are pruned from the scan and never read.
    """
    kept = [value[f.name].alias(f.name) for f in dtype.fields if f.name not in dropped]
    return F.when(value.isNotNull(), F.struct(*kept))


def conform(value: Column, source: DataType, target: DataType) -> Column:
    """Reshape ``value`` (of type ``source``) to ``target``.

    Fields missing from ``source`` become typed nulls, extra fields are dropped
    and leaf types are cast.  Used after schema inference, where absent or
    differently typed fields would otherwise fail the nested projections.
    """
    if isinstance(target, StructType):
        if not isinstance(source, StructType):
            return F.lit(None).cast(target)
        present = {f.name: f.dataType for f in source.fields}
        parts = []
        for f in target.fields:
            if f.name in present:
                parts.append(conform(value[f.name], present[f.name], f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(value.isNotNull(), F.struct(*parts))
    if isinstance(target, ArrayType):
        if not isinstance(source, ArrayType):
            return F.lit(None).cast(target)
        return F.transform(value, lambda x: conform(x, source.elementType, target.elementType))
    if source == target:
        return value
    return value.try_cast(target) if hasattr(value, "try_cast") else value.cast(target)
