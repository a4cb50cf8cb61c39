"""Ranked search by words: the best documents of a corpus for each of a set of items.

Two passes over the documents. The first counts how many documents hold each searched
term. The second indexes the texts slice by slice and searches every slice for every item:
the item's short posting lists are summed into accumulators first, and these then act as
one more list, with one bound, beside the long lists. Documents are taken from the lists
that can still lift one into the item's best; the other lists are only looked up for
documents that their bounds leave in the race. Each task keeps the best documents of the
slices it has seen, so later slices are mostly skipped.

Only the searched terms travel to the tasks, in blocks of a bounded number of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.tables import stored
from seriesmart.llm.wordscan import LOWER, Texts, hash_spans, runs, spans_of, text_slices

#: Terms, counted once for each item, that one pair of passes searches for.
BLOCK_TERMS = 1_000_000
#: A posting list is short if it holds at most this share of a slice's documents.
SHORT_SHARE = 0.1
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every term, in order; A-Z count as a-z.

    A term is a run of digits, letters and characters beyond ASCII.
    """
    starts, ends, doc = spans_of(texts, TERM_BYTES[texts.data])
    return doc, hash_spans(LOWER[texts.data], starts, ends)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            doc, hashes = term_hashes(texts)
            order = np.lexsort((hashes, doc))
            doc, hashes = doc[order], hashes[order]
            once = runs(doc, hashes)
            ends = np.searchsorted(doc[once], np.arange(len(texts.rows) + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(texts.rows[0], len(texts.rows)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[once].view(np.int64)))],
                ["item", "terms"])


def _known(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and their numbers there."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[at] == hashes)
    return found, at[found]


def _count_rows(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of one task: documents that hold term i as row i, then documents with terms and
    all terms as the two rows after the last term."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                doc, hashes = term_hashes(texts)
                counts[size] += len(runs(doc))
                counts[size + 1] += len(doc)
                found, term = _known(vocabulary, hashes)
                once = np.unique(term * len(texts.rows) + doc[found])
                counts[:size] += np.bincount(once // len(texts.rows), minlength=size)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["term", "n"])

    return rows


class Corpus(NamedTuple):
    """What a search needs to know of all documents: those with terms, their terms, and the
    weight of each searched term."""

    documents: int
    terms: int
    weights: np.ndarray


class Postings(NamedTuple):
    """The index of a slice: documents and impacts of term i lie between offsets[i] and offsets[i + 1]."""

    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


def index_slice(texts: Texts, vocabulary: np.ndarray, corpus: Corpus) -> Postings:
    """Posting lists of the searched terms, in order of document. An impact is a term's whole
    contribution to a document's score."""
    doc, hashes = term_hashes(texts)
    docs = len(texts.rows)
    length = np.bincount(doc, minlength=docs)
    found, term = _known(vocabulary, hashes)
    pairs, count = np.unique(term * docs + doc[found], return_counts=True)
    term, doc = pairs // docs, pairs % docs
    norm = 100 - 90 + (90 * length[doc] * corpus.documents) // max(1, corpus.terms)
    impacts = corpus.weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * norm))
    return Postings(np.searchsorted(term, np.arange(len(vocabulary) + 1)), doc, impacts)


def _sum_lists(docs: np.ndarray, impacts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct documents in order, with the sums of their impacts."""
    order = np.argsort(docs, kind="stable")
    docs, impacts = docs[order], impacts[order]
    at = runs(docs)
    return (docs[at], np.add.reduceat(impacts, at)) if len(at) else (docs, impacts)


def search_slice(index: Postings, terms: np.ndarray, docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a slice, and their scores, among them all that score `least` or more (and
    more than 0). `terms` are the numbers of an item's terms."""
    lists = [slice(index.offsets[t], index.offsets[t + 1]) for t in terms if index.offsets[t] < index.offsets[t + 1]]
    short = [x for x in lists if x.stop - x.start <= SHORT_SHARE * docs]
    iterators = [(index.docs[x], index.impacts[x]) for x in lists if x.stop - x.start > SHORT_SHARE * docs]
    if short:  # term at a time: the short lists become one
        iterators.append(_sum_lists(*(np.concatenate([values[x] for x in short]) for values in index[1:])))
    iterators = sorted(((int(impacts.max()), found, impacts) for found, impacts in iterators), key=lambda i: i[0])
    bounds = np.cumsum([0, *(i[0] for i in iterators)])
    # The first `passive` lists together can't lift a document to the limit.
    passive = int(np.searchsorted(bounds[1:], max(1, least)))
    if passive == len(iterators):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, scores = _sum_lists(*(np.concatenate([i[k] for i in iterators[passive:]]) for k in (1, 2)))
    for k in range(passive - 1, -1, -1):  # look up what is left of the race, largest bound first
        hopeful = scores + bounds[k + 1] >= least
        found, scores = found[hopeful], scores[hopeful]
        _, listed, impacts = iterators[k]
        at = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
        scores = scores + np.where(listed[at] == found, impacts[at], 0)
    good = scores >= max(1, least)
    return found[good], scores[good]


def _search_rows(
    vocabulary: np.ndarray, items: list[np.ndarray], corpus: Corpus, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k best documents of one task for every item: (item number, doc, score)."""
    last = np.iinfo(np.int64).max

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none, none.astype(bool))] * len(items)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                index = index_slice(texts, vocabulary, corpus)
                own = batch.column(0).slice(texts.rows[0], len(texts.rows))
                missing = own.is_null().to_numpy(zero_copy_only=False)
                ids = own.fill_null(last).to_numpy(zero_copy_only=False)
                for i, terms in enumerate(items):
                    scores, names, nulls = best[i]
                    found, new = search_slice(index, terms, len(texts.rows), int(scores[-1]) if len(scores) == k else 1)
                    if len(found):
                        scores, names, nulls = (np.concatenate(x) for x in (
                            (scores, new), (names, ids[found]), (nulls, missing[found])))
                        top = np.lexsort((nulls, names, -scores))[:k]
                        best[i] = scores[top], names[top], nulls[top]
        sizes = [len(b[0]) for b in best]
        if sum(sizes):
            scores, names, nulls = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(items)), sizes)), pa.array(names, mask=nulls), pa.array(scores)],
                ["number", "doc", "score"])

    return rows


def _search_block(texts: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(row, item, doc, score): every task's best documents for the items (row, item, terms) of one block."""
    spark = texts.sparkSession
    rows = items.toArrow()
    terms = rows["terms"].combine_chunks()
    hashes = terms.flatten().to_numpy().view(np.uint64)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    found = texts.select("text").mapInArrow(_count_rows(vocabulary), "term long, n long")
    found = found.groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # at most one row for each searched term, and two
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    documents, all_terms = map(int, counts[-2:])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in counts[:-2]], np.int64)
    ends = np.cumsum(terms.value_lengths().to_numpy())
    search = _search_rows(vocabulary, np.split(numbers, ends[:-1]), Corpus(documents, all_terms, weights), k)
    names = spark.createDataFrame(
        pa.table({"number": pa.array(np.arange(rows.num_rows)), "row": rows["row"], "item": rows["item"]}))
    return texts.mapInArrow(search, "number long, doc long, score long").join(names, "number").drop("number")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The `k` best documents of each item: (`item_id`, rank, `doc_id`, score), rank from 1.

    A document's score adds up, over the item's distinct terms, floor(1000 ln((2N + 2) /
    (2 df + 1))) times (1e9 tf) div (1000 tf + 8 m), where m is 10 + (90 n N) div L: N
    documents have terms, L in all and n here, df of them hold the term and this one tf times.
    Equal scores rank by id.

    Defined results for odd input: null and empty texts have no terms; documents without a
    term of the item don't rank, so an item may have fewer than k rows or none; repeated rows
    of either table rank one by one, each item row by itself if its id is repeated; null ids
    come last among equal scores; an empty table on either side gives no rows.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    kind = items.schema[item_id].dataType.simpleString()
    wanted = stored(
        items.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
        .mapInArrow(_item_terms, f"item {kind}, terms array<long>").where(F.size("terms") > 0)
        .withColumn("row", F.monotonically_increasing_id()),
        "search-items")
    blocks = 1 + (wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS
    found = None
    for b in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == b)
        if not block.isEmpty():
            part = _search_block(texts, block, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"doc long, score long, row long, item {kind}")
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")
