"""A text quality classifier by nearest-neighbour voting in a latent-semantic space.

A bounded sample of labelled texts is turned into weighted counts of hashed terms: words,
and word shapes such as capitals, closing punctuation or a repeat of the word before. A
truncated singular value decomposition gives the latent space. The labelled vectors, a few
hundred kilobytes, go to every task; each text's exact cosines with all of them are computed
in blocks, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.wordscan import LOWER, SPACE, Texts, hash_spans, mix, spans_of, text_slices

#: Bound of the labelled sample, half of it for each label.
MAX_LABELLED = 3000
WORD_TERMS = 2048
SHAPE_TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 25


def term_counts(texts: Texts) -> np.ndarray:
    """Damped counts of hashed terms, one row for each text; the last column is 1 everywhere,
    so that an empty text has a place in the space too."""
    docs, data = len(texts.rows), texts.data
    starts, ends, doc = spans_of(texts, ~SPACE[data])
    words = hash_spans(LOWER[data], starts, ends)
    first, last = data[starts].astype(np.uint64), data[ends - 1].astype(np.uint64)
    upper = lambda c: ((c >= 65) & (c <= 90)).astype(np.uint64)
    letter = lambda c: ((c | 32) >= 97) & ((c | 32) <= 122) | (c >= 128)
    mark = np.where(letter(last), 0, last)
    same = np.zeros(len(words), np.uint64)
    same[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    size = np.minimum(ends - starts, 15).astype(np.uint64) // np.uint64(4)
    shape = ((np.where(letter(first), upper(first), first) * 256 + mark) * 2 + upper(last)) * 8 + same * 4 + size
    width = WORD_TERMS + SHAPE_TERMS + 1
    at = doc * width
    counts = np.bincount(at + (words % WORD_TERMS).astype(np.int64), minlength=docs * width)
    counts += np.bincount(at + WORD_TERMS + (mix(shape) % SHAPE_TERMS).astype(np.int64), minlength=docs * width)
    out = counts.reshape(docs, width).astype(np.float32)
    total = np.maximum(1, np.bincount(doc, minlength=docs))[:, None]
    # Shares of the text, so that long and short texts compare; square roots damp frequent terms.
    out = np.sqrt(out / total)
    out[:, -1] = 0.1 + np.log1p(total[:, 0]) / 20
    return out


class Model(NamedTuple):
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    prior: float


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


def fit(texts: list[str], labels: list[int], share: float) -> Model:
    """The space and the labelled vectors in it. `share` is label 1's share of all labelled
    rows; votes are weighted to match it, whatever the shares in the sample."""
    counts = np.concatenate([term_counts(t) for t in text_slices(pa.array(texts, pa.string()))])
    y = np.array(labels, np.float32)
    weights = np.log((1 + len(y)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(counts * weights)
    # Randomised range finder: two power steps are plenty for a few dozen dimensions.
    basis = np.random.default_rng(7).standard_normal((weighted.shape[1], DIMENSIONS + 8)).astype(np.float32)
    for _ in range(3):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, turned = np.linalg.svd(weighted @ basis, full_matrices=False)
    axes = (basis @ turned.T)[:, :DIMENSIONS]
    ones = float(y.mean())
    votes = np.where(y == 1, share / max(ones, 1e-9), (1 - share) / max(1 - ones, 1e-9)).astype(np.float32)
    return Model(weights, axes, _unit(weighted @ axes), y, votes, share)


def score(model: Model, counts: np.ndarray) -> np.ndarray:
    near = _unit(_unit(counts * model.weights) @ model.axes) @ model.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    # High powers make the nearest neighbours count most among cosines that are all close to 1.
    weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 32 * model.votes[best] + 1e-12
    return (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str) -> tuple[list, list, float]:
    """Up to MAX_LABELLED / 2 texts of each label, drawn by a hash of the id, and label 1's share."""
    known = labels.where(F.col(label).isin(0, 1)).select(doc_id, label)
    share = known.agg(F.avg(label)).first()[0]
    luck = F.xxhash64(F.lit(3), doc_id)
    half = [known.where(F.col(label) == y).orderBy(luck, doc_id).limit(MAX_LABELLED // 2) for y in (0, 1)]
    chosen = docs.select(doc_id, text).join(F.broadcast(half[0].union(half[1])), doc_id)
    rows = chosen.select(F.coalesce(text, F.lit("")).alias("t"), F.col(label).alias("y"), luck.alias("l")).collect()
    rows = sorted(rows, key=lambda r: (r["l"], r["t"]))
    return [r["t"] for r in rows], [r["y"] for r in rows], 0.5 if share is None else float(share)


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """(`doc_id`, score, predicted) for each row of `docs`, learnt from `labels` (id, 0 or 1).

    score is between 0 and 1, higher where label 1 is likelier; predicted is 1 from 0.5 on.
    Defined results for odd input: null texts count as empty and get the score of texts with
    hardly a word; labels other than 0 and 1 are left out; with no labelled text every score
    is label 1's share, or 0.5.
    """
    texts, known, share = labelled_sample(docs, labels, doc_id, text, label)
    model = fit(texts, known, share) if texts else None
    kind = docs.schema[doc_id].dataType.simpleString()
    scored = docs.select(doc_id, text).mapInArrow(_scorer(model, share), f"`{doc_id}` {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _scorer(model: Model | None, share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                n = len(texts.rows)
                scores = score(model, term_counts(texts)) if model else np.full(n, share)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(int(texts.rows[0]), n), pa.array(np.clip(scores, 0, 1).astype(np.float64))],
                    batch.schema.names[:1] + ["score"])

    return rows
