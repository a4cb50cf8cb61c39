"""Repeated passages across a corpus, found by overlapping windows of three lines.

Every three consecutive lines of a text are hashed. A window that stands in the corpus
more than once keeps its first occurrence, by document id and position; the lines that
later occurrences cover are merged into intervals and removed.

A line is a line with a non-space character together with the blank lines after it, and
is compared without surrounding white space, so removal leaves the rest of a text as it was.

Defined results for odd input: null and empty texts, and texts of fewer than three lines,
stay as they are. Rows that share id and text are one document, and all of them keep what it
keeps; other rows of the same id are documents of their own, in an order that depends on their
texts. Null ids come first. An empty table gives no rows, and other columns pass through,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.tables import number_of, numbered, renamed, stored

WINDOW = 3
# A line break before the next line that isn't blank.
BREAK = r"\n(?=[^\S\n]*+\S)"


def _lines(text: Column) -> Column:
    return F.split(text, BREAK, -1)


def _document(doc_id: str, text: str) -> Column:
    """What tells documents apart, and orders them."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Windows that stand earlier in the corpus too: (doc<id, hash>, start), start counted from 0."""
    hashes = F.transform(_lines(F.col(text)), lambda line: F.when(
        line.rlike(r"\S"), F.xxhash64(F.regexp_replace(line, r"^\s++|\s++$", ""))))
    lines = docs.where(F.col(text).isNotNull()).select(_document(doc_id, text).alias("doc"), hashes.alias("h"))
    # The condition on the size stays inside the expression: as a filter it would be pushed
    # below the projection and hash every line twice.
    hashed = F.when(F.size("h") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("h") - WINDOW),
        lambda i: F.when(F.get("h", i).isNotNull(), F.xxhash64(*(F.get("h", i + k) for k in range(WINDOW)))),
    ))
    windows = lines.select("doc", F.posexplode(hashed).alias("start", "window")).where(F.col("window").isNotNull())
    place = F.struct("doc", "start")
    # One short row per repeated window, with a hash of its first place; written out, so that the
    # join below reads plain scans and a window that very many documents share is split over tasks.
    firsts = stored(
        windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("window", F.xxhash64("first").alias("first")),
        "line-windows",
    )
    return windows.join(firsts, "window").where(F.xxhash64(place) != F.col("first")).select("doc", "start")


def covered_lines(windows: DataFrame) -> DataFrame:
    """Merge windows into maximal intervals of lines: (doc, cuts array<struct<first,last>>)."""
    by_start = Window.partitionBy("doc").orderBy("start")
    opens = F.coalesce(F.col("start") > F.lag("start").over(by_start) + WINDOW, F.lit(True))
    return (
        windows.withColumn("opens", opens.cast("int"))
        .withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("first"), (F.max("start") + WINDOW - 1).alias("last"))
        .groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    )


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str = "lines_removed"
) -> DataFrame:
    """`docs` without the lines that repeated windows cover, plus their number in `removed`, which
    replaces a column of that name."""
    names, doc_id, text = docs.columns, number_of(docs, doc_id), number_of(docs, text)
    docs = numbered(docs)
    # Most ids are unique, and then say enough: without the hashes the table of cuts stays small.
    ids = docs.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg((F.count("*") == 1).alias("unique"))
    found = covered_lines(repeated_windows(docs, doc_id, text)).withColumn("id", F.col("doc.id"))
    found = stored(found.join(ids, "id", "left").select(
        "id", F.when(~F.coalesce("unique", F.lit(False)), F.col("doc.hash")).alias("hash"), "cuts"), "line-cuts")
    docs = docs.join(found.where("hash is null").select("id", "cuts"), F.col(doc_id) == F.col("id"), "left").drop("id")
    others = found.where("hash is not null").select(F.struct("id", "hash").alias("doc"), F.col("cuts").alias("own"))
    if not others.isEmpty():
        docs = docs.join(others, _document(doc_id, text) == F.col("doc"), "left").withColumn("cuts", F.coalesce("cuts", "own"))
    kept = F.filter(_lines(F.col(text)), lambda _, i: ~F.exists(
        "cuts", lambda c: (c["first"] <= i) & (i <= c["last"])))
    count = F.aggregate("cuts", F.lit(0), lambda a, c: a + c["last"] - c["first"] + 1)
    has = F.col("cuts").isNotNull()
    return (
        docs.withColumn("removed", F.when(has, count).otherwise(F.lit(0)))
        .withColumn(text, F.when(has, F.array_join(kept, "\n")).otherwise(F.col(text)))
        .select(*renamed(names, removed), F.col("removed").alias(removed))
    )
