"""Text quality rules on repetition, by suffix arrays over words.

The suffixes of each text are sorted by prefix doubling. Neighbours in that order share the
longest common prefixes, which give every position the longest word sequence that starts
there and stands elsewhere in the text too. The union of those maximal repeats and the
longest of them decide whether a text is kept.

Texts are handled in slices of a few megabytes inside a scan, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.wordscan import SPACE, Texts, hash_spans, mix, runs, sort_within, spans_of, text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Repeats of at least this many words count as covered.
MIN_REPEAT = 5
MAX_COVERED = 0.3
MAX_LONGEST_SHARE = 0.25
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def longest_repeats(doc: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest sequence that starts there and also
    starts at another place of the same text. `doc` is sorted."""
    n = len(words)
    order = sort_within(doc, words)
    at = runs(doc[order], words[order])
    size = np.diff(np.append(at, n))
    rank = np.empty(n, np.int32)
    rank[order] = np.repeat(at, size)
    levels, step = [rank], 1
    active = order[np.repeat(size > 1, size)]
    while len(active):
        after = np.minimum(active + step, n - 1)
        inside = (active + step < n) & (doc[after] == doc[active])
        key = rank[active].astype(np.int64) * (n + 1) + np.where(inside, rank[after] + 1, 0)
        sort = np.argsort(key)
        active, key = active[sort], key[sort]
        at = runs(key)
        size = np.diff(np.append(at, len(key)))
        old = rank[active]
        first = runs(old)
        base = np.repeat(first, np.diff(np.append(first, len(old))))
        rank = rank.copy()
        rank[active] = old + np.repeat(at, size) - base
        levels.append(rank)
        active = active[np.repeat(size > 1, size)]
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    shared = np.zeros(max(0, n - 1), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + shared, b + shared
        inside = np.maximum(i, j) < n
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        shared[inside & (levels[k][i] == levels[k][j]) & (doc[i] == doc[a]) & (doc[j] == doc[b])] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[b] = shared
    longest[a] = np.maximum(longest[a], shared)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in the union of the spans."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1))[:n] > 0


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The counts behind the rules, one value for each text."""
    docs, data = len(texts.rows), texts.data
    word = ~SPACE[data]

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]

    starts, ends, doc = spans_of(texts, word)
    words, n = hash_spans(data, starts, ends), len(starts)
    n_words = np.bincount(doc, minlength=docs)

    line_start, line_end, line_doc = spans_of(texts, data != 10)
    inked = np.concatenate(([0], np.cumsum(word)))
    has_word = inked[line_end] > inked[line_start]
    line_start, line_end, line_doc = line_start[has_word], line_end[has_word], line_doc[has_word]
    lines = hash_spans(data, line_start, line_end)
    order = sort_within(line_doc, lines)
    distinct = line_doc[order][runs(line_doc[order], lines[order])]

    full = max(0, n - 2)
    windows = np.flatnonzero(doc[:full] == doc[2:])
    triples = mix(mix(mix(words[:full], 1) + words[1:full + 1], 2) + words[2:], 3)[windows]
    order = sort_within(doc[windows], triples)
    at = runs(doc[windows][order], triples[order])
    size = np.diff(np.append(at, len(windows)))
    again = windows[order[np.repeat(size > 1, size)]]

    longest = longest_repeats(doc, words)
    long = np.flatnonzero(longest >= MIN_REPEAT)
    most = np.zeros(docs, np.int64)
    np.maximum.at(most, doc[long], longest[long])
    return {
        "n_words": n_words,
        "word_chars": total(word & ((data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_doc, minlength=docs) - np.bincount(distinct, minlength=docs),
        "n_repeat_words": np.bincount(doc[_covered(again, np.full(len(again), 3), n)], minlength=docs),
        "n_covered_words": np.bincount(doc[_covered(long, longest[long], n)], minlength=docs),
        "longest_repeat": most,
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(batch.num_columns - 1)):
            kept = batch.slice(int(texts.rows[0]), len(texts.rows))
            found = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(found[m].astype(np.int64)) for m in MEASURES)],
                [*kept.schema.names, *MEASURES])


def judge_repetition(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(`doc_id`, the MEASURES, base_failed, kept), one row for each row of `docs`.

    base_failed: fewer than 50 words, or over half of the words lie in three-word windows
    that the text repeats. kept: not base_failed, and repeats of five words and more cover
    at most MAX_COVERED of the words, the longest at most MAX_LONGEST_SHARE.

    Defined results for odd input: a null text counts as empty, and an empty one has no words
    and fails; repeated rows are judged one by one.
    """
    return _judge(docs.select(F.col(doc_id), F.col(text).alias("_text"))).drop("_text")


def _judge(rows: DataFrame) -> DataFrame:
    """`rows`, whose last column is the text, with the measures and verdicts."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    n, covered, longest = F.col("n_words"), F.col("n_covered_words"), F.col("longest_repeat")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    return (
        rows.mapInArrow(_rows, fields + "".join(f", {m} long" for m in MEASURES))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (covered <= MAX_COVERED * n) & (longest <= MAX_LONGEST_SHARE * n))
    )


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` whose texts pass, with their own columns."""
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names)))).withColumn("_text", F.col(f"c{names.index(text)}"))
    # The text travels once: its own column is dropped and read back from the last one.
    at = f"c{names.index(text)}"
    judged = _judge(plain.drop(at)).where("kept")
    return judged.select(*(F.col("_text" if f"c{i}" == at else f"c{i}").alias(x) for i, x in enumerate(names)))
