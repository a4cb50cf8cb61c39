"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

The encoding of a prefix ends in one certain token, so a piece can be read from left to
right: a thread is a token in progress plus the token before it, and a token may follow
another only if merging the two leaves them as they are. The live threads form one state.
States and transitions are built when they are first needed and remembered. Each transition
names the token that ends there; tokens are emitted at the end of a piece or, in a long one,
after every LOOKAHEAD bytes up to the place where all live threads meet.

Pieces are the matches of the split pattern; ids are those of the rank file.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from seriesmart.llm.chunks import MOST_CHUNKS, ChunkEncoder
from seriesmart.llm.wordscan import SLICE_BYTES

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States and pairs of tokens that a worker remembers; when full, they are built anew.
MOST_STATES = 200_000
MOST_PAIRS = 1_000_000
#: Bytes read before the tokens of a long piece are emitted.
LOOKAHEAD = 1024
_ROOT = 0


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks: one base64 string and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes pieces of bytes with the merges that `ranks` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        self.depth = [0]
        for token, rank in ranks.items():
            node = _ROOT
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][byte]
            self.token_at[node] = rank
        self.follows: dict[tuple[int | None, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple, int] = {}
        self.threads: list[tuple] = []
        self.steps: dict[int, tuple[int, int]] = {}  # by 256 * state + byte
        self.start = self._state(((_ROOT, None),))

    def _state(self, threads: tuple) -> int:
        if threads not in self.states:
            self.states[threads] = len(self.threads)
            self.threads.append(threads)
        return self.states[threads]

    def merged(self, piece: bytes) -> list[int]:
        """The encoding by its definition: always merge the pair of lowest rank, leftmost first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, before: int | None, token: int) -> bool:
        pair = (before, token)
        if pair not in self.follows:
            if len(self.follows) > MOST_PAIRS:
                self.follows.clear()
            both = [token] if before is None else [before, token]
            self.follows[pair] = self.merged(b"".join(map(self.tokens.__getitem__, both))) == both
        return self.follows[pair]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and the one token that the encoding ends in after this byte."""
        live, ended = [], None
        for node, before in self.threads[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token_at[child]
            if ended is None and token is not None and self.may_follow(before, token):
                ended = token
            if self.children[child]:
                live.append((child, before))
        self.steps[256 * state + byte] = found = self._state((*live, (_ROOT, ended))), ended
        return found

    def _emit(self, ends: list[int], at: int) -> list[int]:
        """The tokens of the first `at` bytes, where ends[i] is the token that ends with byte i."""
        out = []
        while at:
            out.append(ends[at - 1])
            at -= self.sizes[ends[at - 1]]
        return out[::-1]

    def _agreed(self, ends: list[int], state: int) -> int:
        """How many bytes have tokens that no later byte can change: where all live threads meet."""
        starts = {len(ends) - self.depth[node] for node, _ in self.threads[state]}
        while len(starts) > 1:
            last = max(starts)
            starts.remove(last)
            starts.add(last - self.sizes[ends[last - 1]])
        return starts.pop()

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.threads) > MOST_STATES:
            self._forget()
        state, out, ends, steps = self.start, [], [], self.steps
        for first in range(0, len(piece), LOOKAHEAD):
            if first:
                sure = self._agreed(ends, state)
                out += self._emit(ends, sure)
                del ends[:sure]
            for byte in piece[first:first + LOOKAHEAD]:
                state, token = steps.get(256 * state + byte) or self._step(state, byte)
                ends.append(token)
        return out + self._emit(ends, len(ends))


def decode_stream(tokens: dict[int, bytes], blocks: Iterable[Iterable[int]]) -> Iterator[str]:
    """Text of a stream of id blocks. A character whose bytes are split over tokens or blocks
    waits in the decoder's state until it is complete; invalid bytes become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, block)))
    yield decoder.decode(b"", True)


@cache
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each id of a rank file, kept for all tasks of a worker."""
    return {rank: token for token, rank in read_ranks(path).items()}


@cache
def rank_encoder(path: str) -> tuple[Transducer, ChunkEncoder]:
    """A worker's transducer for a rank file, kept for all its tasks."""
    transducer = Transducer(read_ranks(path))
    pieces = regex.compile(SPLIT_PATTERN).findall

    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(texts: list[str]) -> list[bytes]:
        # Letters after at most one space are one piece; only other chunks need the pattern.
        return [pack([i for piece in ([t] if t[1:].isalpha() and (t[0] == " " or t[0].isalpha()) else pieces(t))
                      for i in transducer.encode(piece.encode())]) for t in texts]

    return transducer, ChunkEncoder(encode, spaces_matter=True, most=MOST_CHUNKS // 2)


def text_blocks(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[tuple[int, list[str]]]:
    """A batch's texts in blocks of about `size` characters, each with its first row; null is empty."""
    first, block, chars = 0, [], 0
    texts = (text for at in range(0, batch.num_rows, 256) for text in batch.column(column).slice(at, 256).to_pylist())
    for i, text in enumerate(texts):
        block.append(text or "")
        chars += len(block[-1])
        if chars >= size:
            yield first, block
            first, block, chars = i + 1, [], 0
    if block:
        yield first, block


def _encoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoder = rank_encoder(ranks)[1]
    for batch in batches:
        for first, block in text_blocks(batch, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(block)), pa.array(encoder(block), pa.binary())],
                [batch.schema.names[0], "ids"])


def encode_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(`doc_id`, ids binary): ids as little-endian unsigned 32-bit numbers, one row for each row.

    `ranks` is the path of a rank file that every executor has. Null texts count as empty
    and have no ids.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(lambda b: _encoded(b, ranks), f"`{doc_id}` {kind}, ids binary")


def _digests(encoded: Iterator[pa.RecordBatch], tokens: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in encoded:
        sizes, digests, texts = [], [], []
        for ids in batch.column(1):
            raw = ids.as_py()
            numbers = np.frombuffer(raw, "<u4")
            text = sha256()
            blocks = (numbers[i:i + 65536].tolist() for i in range(0, len(numbers), 65536))
            for piece in decode_stream(tokens, blocks):
                text.update(piece.encode())
            sizes.append(len(numbers))
            digests.append(sha256(raw).hexdigest())
            texts.append(text.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
            [batch.schema.names[0], "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(`doc_id`, n_tokens, ids_sha256, decoded_sha256): texts encoded as by `encode_texts` and
    decoded as a stream, in the same worker."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _digests(_encoded(batches, ranks), token_bytes(ranks))

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        rows, f"`{doc_id}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
