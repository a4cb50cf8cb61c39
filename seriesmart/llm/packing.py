"""Packing of documents into training windows of several lengths.

A document's ids beyond full windows go to the shortest window length that holds them. Each
length is packed from the longest down: what a window lacks is filled with whole remainders
from shorter lengths, and at last with a cut one, so every window is full. Windows are then
dealt into steps of equally many tokens of one length.

Each task packs its own part of the table in bounded buffers, with no shuffle of texts.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.bpe_transducer import text_blocks
from seriesmart.llm.chunks import MOST_CHUNKS, tokenizer_encoder
from seriesmart.llm.tables import stored

LENGTHS = (4096, 2048, 1024, 512, 256)
#: Ids that wait in a task before it packs.
BUFFER_TOKENS = 2_000_000
#: Ids in one training step.
STEP_TOKENS = 64 * 4096


class Packer:
    """Packs (row, start, ids) remainders; `pieces` holds (row, start, ids, window, offset, length,
    place), the window's number among all and among those of its length."""

    def __init__(self, lengths: tuple[int, ...] = LENGTHS):
        self.lengths = lengths
        self.waiting: dict[int, deque] = {n: deque() for n in lengths}
        self.tokens = 0
        self.windows = 0
        self.places: Counter[int] = Counter()
        self.pieces: list[tuple] = []

    def _window(self, parts: list[tuple], length: int) -> None:
        offset = 0
        for row, start, ids in parts:
            self.pieces.append((row, start, ids, self.windows, offset, length, self.places[length]))
            offset += len(ids)
        self.tokens -= offset
        self.windows += 1
        self.places[length] += 1

    def _route(self, row: object, start: int, ids: np.ndarray) -> None:
        self.waiting[min(n for n in self.lengths if n >= len(ids))].append((row, start, ids))

    def add(self, row: object, ids: np.ndarray) -> None:
        longest, at = self.lengths[0], 0
        self.tokens += len(ids)
        while len(ids) - at >= longest:
            self._window([(row, at, ids[at:at + longest])], longest)
            at += longest
        if at < len(ids):
            self._route(row, at, ids[at:])

    def _fill(self, gap: int) -> list[tuple]:
        """Remainders of `gap` ids in all, or of fewer if nothing else waits."""
        parts = []
        while gap:
            fits = next((n for n in self.lengths if n <= gap and self.waiting[n]), None)
            if fits:
                parts.append(self.waiting[fits].popleft())
            else:
                short = next((n for n in reversed(self.lengths) if self.waiting[n]), None)
                if not short:
                    break
                row, start, ids = self.waiting[short].popleft()
                parts.append((row, start, ids[:gap]))
                if len(ids) > gap:
                    self._route(row, start + gap, ids[gap:])
            gap -= len(parts[-1][2])
        return parts

    def pack(self, last: bool = False) -> None:
        """Pack what waits. Less than the longest window may stay for the next call, unless it
        is the last: then that rest is cut into windows of powers of two, without padding."""
        for length in self.lengths:
            while self.waiting[length] and self.tokens >= (length if last else self.lengths[0]):
                self._window([first := self.waiting[length].popleft(), *self._fill(length - len(first[2]))], length)
        while last and self.tokens:
            length = 1 << (self.tokens.bit_length() - 1)
            self._window(self._fill(length), length)


def _packed(tokenizer: str, end_id: int, most_chunks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def table(packer: Packer, kind: pa.DataType, name: str, task: int) -> pa.RecordBatch:
        pieces, packer.pieces = packer.pieces, []
        numbers = [[start, len(ids), crc32(ids), total, (task << 32) + window, offset, length, place]
                   for (_, total), start, ids, window, offset, length, place in pieces]
        columns = np.array(numbers, np.int64).reshape(-1, 8).T
        return pa.RecordBatch.from_arrays(
            [pa.array([row for (row, _), *_ in pieces], kind), *map(pa.array, columns)],
            [name, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "place"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier jobs left in this worker
        encoder = tokenizer_encoder(tokenizer, "<u4", False, most_chunks)
        packer, task, end = Packer(), TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        field = None
        for batch in batches:
            field = batch.schema.field(0)
            for first, block in text_blocks(batch, 1):
                for row, ids in zip(batch.column(0).slice(first, len(block)).to_pylist(), encoder(block), strict=True):
                    ids = np.frombuffer(ids + end, "<u4")
                    packer.add((row, len(ids)), ids)
                if packer.tokens >= BUFFER_TOKENS:
                    packer.pack()
                if packer.pieces:
                    yield table(packer, field.type, field.name, task)
        if field:
            packer.pack(last=True)
            yield table(packer, field.type, field.name, task)

    return rows


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", most_chunks: int = MOST_CHUNKS
) -> DataFrame:
    """One row for each piece of a document: `doc_id`, start (ids of the document before it),
    length, ids_crc32, doc_tokens, sequence_id, offset in that sequence, window (the sequence's
    length) and step (its training step among windows of that length).

    `tokenizer` is the path of a tokenizer file that every executor has; each document ends
    with `end_id`. Workers remember the ids of up to twice `most_chunks` chunks of text; fewer take
    less memory and more time. Every id lies in exactly one piece. Defined results for odd input: a null
    text counts as empty and is packed as its end id; repeated rows are packed one by one; an
    empty table gives no rows.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "place")
    pieces = stored(
        docs.select(doc_id, text).mapInArrow(
            _packed(tokenizer, end_id, most_chunks), f"`{doc_id}` {kind}" + "".join(f", {n} long" for n in names)),
        "packed-pieces",
    )
    # Steps: a window's number among those of its length is its place in its task, after all
    # windows of earlier tasks. There is one row of prefix sums for each length and task.
    task = F.shiftright("sequence_id", 32)
    before = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = pieces.groupBy("window", task.alias("task")).agg((F.max("place") + 1).alias("n"))
    tasks = tasks.select("window", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    step = F.floor((F.col("earlier") + F.col("place")) * F.col("window") / STEP_TOKENS)
    return pieces.withColumn("task", task).join(tasks, ["window", "task"]).select(
        doc_id, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", step.alias("step"))
