"""Projection, filtering, ordering and union helpers for series tables.

Filters are written against raw columns and literals wherever possible, so that Catalyst
pushes them into the Parquet scan (`PushedFilters`) and prunes row groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.parse import year_end, year_start


def project_columns(
    df: DataFrame,
    columns: Sequence[str] | dict[str, str],
    front: Sequence[str] = ("month",),
) -> DataFrame:
    """Keep (and optionally rename, given a {source: output} mapping) columns, with the
    `front` columns first when present."""
    pairs = list(columns.items()) if isinstance(columns, dict) else [(c, c) for c in columns]
    first = [p for p in pairs if p[1] in front]
    rest = [p for p in pairs if p[1] not in front]
    first.sort(key=lambda p: list(front).index(p[1]))
    return df.select(*[F.col(s).alias(o) for s, o in first + rest])


def drop_null_time(df: DataFrame, time: str = "date") -> DataFrame:
    """Rows whose time key is present."""
    return df.where(F.col(time).isNotNull())


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every listed column present."""
    return df.dropna(subset=list(columns))


def filter_year_range(df: DataFrame, column: str, start_year: int | None, end_year: int | None,
                      is_date: bool = True) -> DataFrame:
    """Keep an inclusive year range; NULL drops. On a date column the bounds are date
    literals (not `year(col)`), so the comparison can reach the scan."""
    cond: Column = F.col(column).isNotNull()
    if start_year is not None:
        cond = cond & (F.col(column) >= (year_start(start_year) if is_date else F.lit(start_year)))
    if end_year is not None:
        cond = cond & (F.col(column) <= (year_end(end_year) if is_date else F.lit(end_year)))
    return df.where(cond)


def date_in_range(column: str, start: str | None, end: str | None) -> Column:
    """True for dates in [start, end] (ISO strings, either end optional)."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return cond


def filter_date_range(df: DataFrame, column: str, start: str | None, end: str | None) -> DataFrame:
    """Keep dates in [start, end] (ISO strings, either end optional)."""
    if start or end:
        df = df.where(date_in_range(column, start, end))
    return df


def filter_entities(df: DataFrame, column: str, ids: Iterable | DataFrame, id_column: str | None = None) -> DataFrame:
    """Keep rows whose `column` is among `ids`: a literal list becomes an IN filter (pushed
    to the scan); a DataFrame becomes a left semi join, whose strategy adaptive execution
    picks from the measured size of the list."""
    if isinstance(ids, DataFrame):
        right = ids.select(F.col(id_column or column).alias(column)).distinct()
        return df.join(right, column, "left_semi")
    return df.where(F.col(column).isin(list(ids)))


def sort_by_time(df: DataFrame, keys: Sequence[str] = (), time: str = "month") -> DataFrame:
    """Final output order: keys, then time ascending with NULL times last."""
    return df.orderBy(*keys, F.col(time).asc_nulls_last())


def union_chunks(chunks: Sequence[DataFrame], ordinal: str = "chunk") -> DataFrame:
    """UNION ALL of chunks aligned by column name, each tagged with its position, so a
    keep-first merge can rank rows by chunk order."""
    tagged = [c.withColumn(ordinal, F.lit(i)) for i, c in enumerate(chunks)]
    out = tagged[0]
    for c in tagged[1:]:
        out = out.unionByName(c, allowMissingColumns=True)
    return out
