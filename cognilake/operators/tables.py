"""Reshape, order and select rows of any table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: list[str], name: str = "name", value: str = "value", keep_nulls: bool = True) -> DataFrame:
    """One row per row of ``df`` and column outside ``ids``, with that column's name and value.

    Names are kept exactly, also with dots or backticks, and when they differ only in case.  The value columns need a
    common type.
    """
    wide = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    places = {c: f"c{i}" for i, c in enumerate(df.columns)}
    values = [c for c in df.columns if c not in ids]
    long = wide.unpivot([places[c] for c in ids], [places[c] for c in values], "place", "cell")
    if not keep_nulls:
        long = long.where("cell IS NOT NULL")
    labels = F.array(*[F.lit(c) for c in df.columns])
    return long.select(*[F.col(places[c]).alias(c) for c in ids],
                       F.get(labels, F.substring("place", 2, 9).cast("int")).alias(name), F.col("cell").alias(value))


def best_by(df: DataFrame, criterion: str, value: str, by: list[str] | None = None) -> DataFrame:
    """Rows that reach the smallest ``value`` of their ``criterion`` (and group ``by``), ties included.

    Null and NaN values never win.  The minima are found by a grouped aggregate and joined back, so no window
    gathers the rows of a criterion.
    """
    keys = [criterion, *(by or [])]
    valid = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    least = valid.groupBy(*keys).agg(F.min(value).alias("_least"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    return valid.alias("a").join(least.alias("b"), same & (F.col(f"a.{value}") == F.col("b._least"))).select("a.*")


def sort_rows(df: DataFrame, *keys: str | Column, levels: dict[str, list] | None = None) -> DataFrame:
    """Sort by ``keys``; a column with ``levels`` follows their order, values outside come last, then nulls."""
    def order(key: str | Column) -> list[Column]:
        if not isinstance(key, str) or key not in (levels or {}):
            return [F.col(key) if isinstance(key, str) else key]
        place = F.array_position(F.array(*map(F.lit, levels[key])), F.col(key))
        return [F.when(F.col(key).isNull(), 2).when(place == 0, 1).otherwise(0), place, F.col(key)]
    return df.orderBy(*[part for key in keys for part in order(key)])


def nest(df: DataFrame, by: list[str], order: list[str], name: str = "rows", limit: int = 100_000) -> DataFrame:
    """One row per group with its rows as an ordered array of structs; exploding the array gives the rows back.

    A group becomes one value in memory, so the sizes are counted first and a group of more than ``limit`` rows
    raises an error.
    """
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    if largest > limit:
        raise ValueError(f"a group has {largest} rows; at most {limit} can be nested")
    rest = [c for c in df.columns if c not in by and c not in order]
    rows = F.array_sort(F.collect_list(F.struct(*order, *rest)))
    return df.groupBy(*by).agg(rows.alias(name))


def apply_by_group(df: DataFrame, by: list[str], function: Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """Turn each group into a table of its own with ``function(key, batches)``.

    The rows of a group arrive as a stream of Arrow batches, so a function that keeps only what it needs works on groups
    of any size.  ``key`` holds the group's values of ``by``.
    """
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(tuple(k.as_py() for k in key), batches)
    # The annotations choose the streaming form, which has to see the types themselves.
    run.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return df.groupBy(*by).applyInArrow(run, schema)
