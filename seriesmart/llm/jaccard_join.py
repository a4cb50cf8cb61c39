"""Near duplicates by exact Jaccard similarity of word shingles, through parity sketches.

A text's set of 5-word shingles is hashed into a sketch: a row of parts, each the XOR of
the shingles that fall into it. Every shingle that only one of two texts has changes one
part at most, so the number of unequal parts is a lower bound of the symmetric difference.
A similarity of at least 0.8 allows a difference of (|A| + |B|) / 9; with more parts than
that, two similar texts agree in at least one. Texts are compared within bands of similar
size, joined on equal parts, and every pair found is verified on the full sets.

Only a part with shingles in it says something. A text with so many empty parts that all
its agreements could be empty is sketched again with another hash, and the few that remain
after the last round meet each other as one group: no link is lost.

Texts with equal sets form one node of the graph from the start. Within a group of nodes
that share a part, each is first compared with the group's smallest node; only nodes that
are still in different components afterwards are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.components import connected_components
from seriesmart.llm.tables import number_of, numbered, renamed, stored
from seriesmart.llm.wordscan import LOWER, SPACE, Texts, hash_spans, mix, runs, sort_within, spans_of, text_slices

SHINGLE = 5
ROUNDS = 6
#: Bits of the filter that names the nodes whose sets are needed: 1 MB, whatever the input.
FILTER_BITS = 1 << 23
#: Parts that a node lists, to tell in which of their common groups two nodes are compared.
LISTED_PARTS = 16
_FILTER_ROW = 1 << 15


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, shingle hash) pairs, sorted; A-Z count as a-z.

    A text of fewer than five words has its whole word sequence as one shingle.
    """
    starts, ends, doc = spans_of(texts, ~SPACE[texts.data])
    words = hash_spans(LOWER[texts.data], starts, ends)
    counts = np.bincount(doc, minlength=len(texts.rows))
    full = max(0, len(words) - SHINGLE + 1)
    hashes = np.zeros(full, np.uint64)
    for k in range(SHINGLE):
        hashes = mix(hashes + words[k:k + full], k + 2)
    whole = doc[:full] == doc[SHINGLE - 1:]
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    first = (np.cumsum(counts) - counts)[few]
    short = mix(counts[few].astype(np.uint64), 99)
    for k in range(SHINGLE - 1):
        more = counts[few] > k
        short[more] = mix(short[more] + words[first[more] + k], k + 2)
    doc, hashes = np.concatenate((doc[:full][whole], few)), np.concatenate((hashes[whole], short))
    order = sort_within(doc, hashes)
    doc, hashes = doc[order], hashes[order]
    distinct = runs(doc, hashes)
    return doc[distinct], hashes[distinct]


def _parts(most: int, fewest: int) -> int:
    """Parts for a difference of up to `most` between sets of at least `fewest` shingles: more
    than `most`, with room for the parts that are expected to stay empty."""
    def lack(p: int) -> float:
        empty = p * math.exp(-fewest / p)
        return empty + 2 * math.sqrt(empty) - (p - most)

    tries = range(most + 1, most + 2 + max(4, most // 3), 1 + most // 100)
    return next((p for p in tries if lack(p) <= 0), min(tries, key=lack))


@cache
def _bands() -> np.ndarray:
    """Rows (smallest size, largest size, most difference, parts): one for each band of sizes,
    and one for the sizes on both sides of each border between bands."""
    rows, low, high = [], 1, 4
    while low < 1 << 30:
        border = math.ceil(0.8 * (high + 1)), high * 5 // 4
        for a, b, most in ((low, high, 2 * high // 9), (*border, (high + border[1]) // 9)):
            rows.append((a, b, most, _parts(most, a) if most else 0))
        low, high = high + 1, high * 3 // 2
    return np.array(rows, np.int64)


def part_hashes(doc: np.ndarray, hashes: np.ndarray, docs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, hash of a non-empty part) arrays; similar texts share at least one."""
    bands = _bands()
    size = np.bincount(doc, minlength=docs)
    for kind in (0, 1, 2):  # a text's own band, the border above it and the one below it
        band = 2 * np.searchsorted(bands[::2, 1], size) + (0, 1, -1)[kind]
        band = np.where(size > 0, band, -1)
        valid = band >= 0
        low, high, most, parts = bands[np.maximum(band, 0)].T
        here = valid & (low <= size) & (size <= high) & (most > 0)
        d, h = doc[here[doc]], hashes[here[doc]]
        for turn in range(ROUNDS):
            if not len(d):
                break
            if turn:
                h = mix(h, 100 + turn)
                order = sort_within(d, h)
                d, h = d[order], h[order]
            part = ((h >> np.uint64(32)) * parts[d].astype(np.uint64)) >> np.uint64(32)
            at = runs(d, part)
            name = mix((band[d[at]].astype(np.uint64) << np.uint64(40)) + part[at], 200 + turn)
            yield d[at], mix(np.bitwise_xor.reduceat(mix(h, 7), at) ^ name, 8)
            again = here & (np.bincount(d[at], minlength=docs) <= most)
            h, d = h[again[d]], d[again[d]]
        left = np.unique(d)
        if len(left):
            yield left, mix(band[left].astype(np.uint64), 300)


def _node_ids(doc: np.ndarray, hashes: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set size and 64-bit id of its set (0 for an empty one)."""
    at = runs(doc)
    ids = np.zeros(docs, np.uint64)
    if len(at):
        ids[doc[at]] = mix(np.add.reduceat(mix(hashes, 9), at), 10)
    return np.bincount(doc, minlength=docs), ids


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            sizes, ids = _node_ids(*shingle_sets(texts), len(texts.rows))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(texts.rows[0], len(texts.rows)), pa.array(sizes.astype(np.int64)),
                pa.array(ids.view(np.int64), mask=sizes == 0)], ["doc", "n", "node"])


def _fresh(ids: np.ndarray, seen: set[int], most: int = 1_000_000) -> np.ndarray:
    """Which texts bring a set that this task hasn't sent yet, so that copies are sent once a
    task. The memory is emptied when full; that only repeats rows."""
    new = np.zeros(len(ids), bool)
    for i, x in enumerate(ids.tolist()):
        if x and x not in seen:
            if len(seen) >= most:
                seen.clear()
            seen.add(x)
            new[i] = True
    return new


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            doc, hashes = shingle_sets(texts)
            _, ids = _node_ids(doc, hashes, len(texts.rows))
            new = _fresh(ids, seen)[doc]
            for d, parts in part_hashes(doc[new], hashes[new], len(texts.rows)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.view(np.int64)), pa.array(ids[d].view(np.int64))], ["part", "node"])


def parity_sketches(doc: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """One array of 64-bit words for each text with shingles. Each shingle flips one bit, so two
    sketches differ in no more bits than the sets differ in shingles. A sketch has about as many
    bits as its set has shingles, rounded up to a power of two; XOR of its halves is the sketch
    of half that length."""
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    first = np.cumsum(words) - words
    bit = (mix(hashes, 12) & (words[doc].astype(np.uint64) * np.uint64(64) - np.uint64(1))).astype(np.int64)
    flips = np.bincount(first[doc] * 64 + bit, minlength=int(words.sum()) * 64) & 1
    packed = np.packbits(flips.astype(np.uint8), bitorder="little").view("<i8")
    return np.split(packed, first[1:])


def _may_link(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two sets allow a Jaccard similarity of 0.8."""
    size_a, size_b, bits_a, bits_b = (F.col(f"{kind}_{x}") for kind in ("size", "bits") for x in (a, b))
    short = F.least(F.size(bits_a), F.size(bits_b))

    def folded(bits: Column) -> Column:
        halves = F.zip_with(F.slice(bits, 1, short), F.slice(bits, short + 1, short), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > short, halves).otherwise(bits)

    unequal = F.aggregate(
        F.zip_with(folded(bits_a), folded(bits_b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (4 * F.greatest(size_a, size_b) <= 5 * F.least(size_a, size_b)) & (9 * unequal <= size_a + size_b)


def _filter_bit(ids: np.ndarray) -> np.ndarray:
    return (mix(ids, 11) >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def _filter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = _filter_bit(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(bits // _FILTER_ROW), pa.array(bits % _FILTER_ROW)], ["r", "b"])


def _set_rows(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                doc, hashes = shingle_sets(texts)
                sizes, ids = _node_ids(doc, hashes, len(texts.rows))
                bit = _filter_bit(ids)
                new = ((wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)
                new[new] = _fresh(ids[new], seen)
                if not new.any():
                    continue
                renumbered, kept = np.cumsum(new) - 1, new[doc]
                ends = np.concatenate(([0], np.cumsum(sizes[new])))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[new].view(np.int64)), pa.array(sizes[new].astype(np.int64)),
                    pa.array(parity_sketches(renumbered[doc[kept]], hashes[kept], sizes[new]), pa.list_(pa.int64())),
                    pa.LargeListArray.from_arrays(pa.array(ends), pa.array(hashes[kept].view(np.int64))).cast(
                        pa.list_(pa.int64()))], ["node", "size", "bits", "shingles"])

    return rows


def _sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, size, bits, shingles) of the given nodes, read again from the texts. A bit filter of fixed
    size keeps most other texts from being sent; the join removes the rest."""
    rows = nodes.mapInArrow(_filter_rows, "r long, b long").groupBy("r").agg(F.bitmap_construct_agg("b").alias("bits"))
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows.collect():  # at most FILTER_BITS / _FILTER_ROW rows of 4 KB
        wanted[r["r"] * _FILTER_ROW // 8:][: _FILTER_ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    found = texts.select("text").mapInArrow(_set_rows(wanted), "node long, size long, bits array<long>, shingles array<long>")
    return stored(found.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "similar-sets")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of at least 0.8. Sketches, a small
    part of a set's size, rule most others out before any set is sent."""
    brief, full = (
        {x: sets.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab"}
        for columns in (("size", "bits"), ("shingles",)))
    likely = pairs.join(brief["a"], "a").join(brief["b"], "b").where(_may_link("a", "b")).select("a", "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return stored(
        likely.join(full["a"], "a").join(full["b"], "b")
        .where(180 * common >= 80 * (F.size("shingles_a") + F.size("shingles_b")))  # 100 |A and B| >= 80 |A or B|
        .select("a", "b"),
        "similar-links",
    )


def _still_apart(shared: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """(part, node, root, size, bits) of the groups of three and more that aren't one component."""
    members = shared.select("part", "node").union(shared.select("part", "leader").distinct())
    members = members.join(roots, "node", "left").select("part", "node", F.coalesce("root", "node").alias("root"))
    apart = members.groupBy("part").agg(
        F.count("*").alias("k"), F.min("root").alias("low"), F.max("root").alias("high")
    ).where("k > 2 and low <> high").select("part")
    members = members.join(apart, "part", "left_semi").join(sets.select("node", "size", "bits"), "node")
    return stored(members, "similar-members")


def _with_first_parts(members: DataFrame) -> DataFrame:
    """`members` with each node's smallest parts."""
    first = members.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("part")), 1, LISTED_PARTS).alias("first"))
    return members.join(first, "node")


def _met_before(part: Column) -> Column:
    """Whether nodes a and b also share a smaller part that both list: they are compared there."""
    return F.coalesce(F.array_min(F.array_intersect("first_a", "first_b")) < part, F.lit(False))


def similar_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(`doc_id`, n_shingles, component_id): component_id is the smallest id that links reach.

    Two texts link when 100 * |A and B| >= 80 * |A or B| over their distinct 5-word shingles.
    Defined results for odd input: null and empty texts have no shingles and are linked with
    nothing, and neither is a null id's text by itself; repeated rows are equal texts and
    share a component; an empty table gives no rows. Sets are told apart by 64-bit hashes.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    sizes = stored(source.mapInArrow(_measure, f"doc {kind}, n long, node long"), "similar-sizes")

    by_part = Window.partitionBy("part").orderBy("node")
    shared = stored(
        source.select("text").mapInArrow(_part_rows, "part long, node long")
        .withColumn("leader", F.first("node").over(by_part)).where("node <> leader").distinct(),
        "similar-parts",
    )
    pairs = stored(shared.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), "similar-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = _sets_of(source, nodes)
    links = _linked(pairs, sets)
    roots = connected_components(links)

    # Most groups are one component by now. In the others, compare with the largest node too.
    members = _still_apart(shared, roots, sets)
    last = members.groupBy("part").agg(F.max(F.struct("node", "root")).alias("last"))
    second = members.join(last, "part").where("root <> last.root").select(
        F.col("node").alias("a"), F.col("last.node").alias("b")).distinct()
    links = links.union(_linked(second, sets))
    roots = connected_components(links)
    members = _with_first_parts(_still_apart(shared, roots, sets))
    a, b = (members.select("part", *(F.col(c).alias(y) for c, y in (
        ("node", x), ("root", f"root_{x}"), ("size", f"size_{x}"), ("bits", f"bits_{x}"), ("first", f"first_{x}"))))
        for x in "ab")
    # Sketches are compared inside the join, and each pair in one of its groups, so it puts out
    # hardly more than true links.
    apart_still = (
        (F.col("a") > F.col("b")) & (F.col("root_a") != F.col("root_b")) & _may_link("a", "b") & ~_met_before(a["part"]))
    rest = a.join(b, (a["part"] == b["part"]) & apart_still).select("a", "b").distinct()
    more = _linked(rest.join(pairs, ["a", "b"], "left_anti"), sets)
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    least = sizes.where("node is not null").groupBy("node").agg(F.min("doc").alias("least"))
    least = least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    whole = least.groupBy("root").agg(F.min("least").alias("component_id"))
    of_node = stored(least.join(whole, "root").select("node", "component_id"), "similar-components")
    return sizes.join(of_node, "node", "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row for each component: that of the smallest id. Texts without words stay.

    Null ids count as larger than all others: such a row stays if no row with an id is similar.
    Of rows that share id and text one stays; rows that share only the id are told apart by
    a 64-bit hash of the text.
    """
    names, doc_id, text = docs.columns, number_of(docs, doc_id), number_of(docs, text)
    docs = numbered(docs)
    key = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    keyed = docs.withColumn("_key", key)
    kept = stored(
        similar_components(keyed, "_key", text).where("_key = component_id")
        .groupBy("_key").agg((F.count("*") > 1).alias("repeated"), F.max("n_shingles").alias("n")),
        "similar-kept")
    copies = F.col("repeated") & (F.col("n") > 0)
    rows = keyed.join(kept.where(~copies), "_key", "left_semi")
    if not kept.where(copies).isEmpty():
        rows = rows.union(keyed.join(kept.where(copies), "_key", "left_semi").dropDuplicates(["_key"]))
    return rows.select(*renamed(names))
