"""Tokenising operators against the public libraries, and vector search against numpy."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesmart.llm import bpe_transducer, packing, queries, top_products
from seriesmart.llm.chunks import tokenizer_encoder
from seriesmart.llm.tables import read_table

# Made-up texts with white space, scripts and marks that tokenizers treat specially.
ODD_TEXTS = [
    "", " ", "   ", "a  b", "a   b", "x\n  y", "x\n \n y", "\t tab \r\n end ", "it's we'll I'D 'S", "é é ÅΣς İ",
    "<|endoftext|> a<|startoftext|>b", "日本語 テキスト 12345 ½ Ⅳ", "😀😀 ​  x", "a" * 3000, "\x1c\x1d a\x1c b\x85 c",
    "ÀÉ!!?? --- ... ***%%% $$5", "0" * 50 + " 1 2 3", " lead", "trail ", "\n\n\npara\n\n\n",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_chunks_change_no_id(spark, small_dir, name, spaces):
    texts = ODD_TEXTS + [r["text"] or "" for r in read_table(spark, small_dir, "documents").collect()]
    encoder = tokenizer_encoder(path(name), "<u4", spaces)
    for _ in range(2):
        assert encoder(texts) == [x.tobytes() for x in plain_ids(name, texts)]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_marks_after_odd_letters(name, spaces):
    """Every kind of character with a comma or a stop after it, between others at random."""
    draw = np.random.default_rng(6)
    odd = [chr(c) for c in [*range(32, 0x500), *range(0x1E00, 0x2070), *range(0x2C60, 0x2C80), *range(0xA720, 0xA7D0), 0x1F600]]
    pick = lambda: "".join(draw.choice(odd, draw.integers(1, 4)))
    texts = [f"{pick()}{c}{mark} {pick()}{c}{mark}{draw.choice(odd)}" for c in [*odd, *"İİΣ"] for mark in ",."]
    encoder = tokenizer_encoder(path(name), "<u4", spaces)
    assert encoder(texts) == [x.tobytes() for x in plain_ids(name, texts)]


def test_transducer_matches_the_library(spark, small_dir):
    import tiktoken

    ranks = bpe_transducer.read_ranks(path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe_transducer.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + [r["text"] or "" for r in read_table(spark, small_dir, "documents").collect()]
    transducer, encoder = bpe_transducer.rank_encoder(path("byte_bpe_50k.tiktoken"))
    for text, ids in zip(texts, encoder(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    draw = np.random.default_rng(1)
    for _ in range(3000):  # bytes that are no text at all
        piece = bytes(draw.choice([97, 32, 116, 104, 101, 195, 169, 255, 240, 159], draw.integers(1, 14)).tolist())
        assert transducer.encode(piece) == transducer.merged(piece)
    parts = ["th", "er", "tion", "a", "ä", "ing", "aaaa"]
    for size in (400, 1024, 3000):  # one piece, whose tokens are emitted in several steps
        for word in ("a" * size, "".join(draw.choice(parts, size))):
            assert transducer.encode(word.encode()) == library.encode_ordinary(word)


def test_streaming_decode_waits_for_whole_characters():
    tokens = bpe_transducer.token_bytes(path("byte_bpe_50k.tiktoken"))
    ids = [next(i for i, t in tokens.items() if t == bytes([b])) for b in "é😀x".encode()]
    pieces = list(bpe_transducer.decode_stream(tokens, ([i] for i in ids)))
    assert "".join(pieces) == "é😀x" and "�" not in pieces
    assert "".join(bpe_transducer.decode_stream(tokens, [ids[:1]])) == "�"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_round_trip_digests(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").collect()}
    result = queries.transducer_round_trip(spark, folder).collect()
    assert len(result) == len(texts)
    for r in result:
        assert r["decoded_sha256"] == sha256(texts[r["doc_id"]].encode()).hexdigest()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_token_files_hold_all_ids_in_order(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = sorted((r["doc_id"], r["text"] or "") for r in read_table(spark, folder, "documents").collect())
    start, want = 0, []
    for (doc, _), ids in zip(docs, plain_ids("byte_bpe_50k.json", [t for _, t in docs]), strict=True):
        ids = np.append(ids, np.uint32(0)).astype("<u4")
        want.append((doc, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in queries.token_file_index(spark, folder).collect()) == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_packing_holds_each_id_once(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = [(r["doc_id"], r["text"] or "") for r in read_table(spark, folder, "documents").collect()]
    ids = {d: np.append(i, np.uint32(2)).astype("<u4")
           for (d, _), i in zip(docs, plain_ids("word_bpe_49k.json", [t for _, t in docs]), strict=True)}
    pieces = queries.packed_sequences(spark, folder).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        at = 0
        for p in own.itertuples():
            assert p.start == at and p.ids_crc32 == crc32(ids[doc][at:at + p.length])
            at += p.length
        assert at == len(ids[doc]) == own["doc_tokens"].iloc[0]
    assert set(pieces["doc_id"]) == set(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() == own["window"].iloc[0] <= 4096  # full, and so without padding
        assert own["step"].nunique() == 1
    steps = pieces.groupby(["window", "step"])["length"].sum()
    assert steps.max() <= packing.STEP_TOKENS


def search(vectors, k):
    """Best k of every 50th vector by brute force."""
    out = set()
    for q, v in vectors:
        if q % 50 == 0:
            scores = sorted((-int(np.dot(v, w)), i) for i, w in vectors if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_search_on_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = read_table(spark, folder, "embeddings").collect()
    valid = [(r[0], np.floor(256 * np.array(r[1], float)).astype(int)) for r in rows
             if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == search(valid, 5)


def test_search_prunes_without_loss(spark):
    """Lengths over three orders of magnitude, many equal vectors, close neighbours and odd rows."""
    draw = np.random.default_rng(4)
    center = draw.standard_normal((6, 8))
    rows = [(i, (center[i % 6] + 0.05 * draw.standard_normal(8)) * 10 ** draw.uniform(-1, 2)) for i in range(900)]
    rows += [(900 + i, np.full(8, 3.0)) for i in range(300)]
    table = [(i, v.tolist()) for i, v in rows] + [(5000, None), (5050, [float("nan")] * 8), (5100, [None] * 8)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = top_products.top_products(frame, F.col("vec_id") % 50 == 0, 5)
    whole = [(i, np.floor(256 * v).astype(int)) for i, v in rows]
    assert {tuple(r) for r in got.collect()} == search(whole, 5)
    assert top_products.top_products(frame.where("vec_id < 0"), F.lit(True), 5).count() == 0
