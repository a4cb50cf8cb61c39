"""Token ids as flat binary files that training jobs map into memory.

Rows are range-partitioned and sorted by document id. Each task writes three files: the ids
of its documents as unsigned integers, the 64-bit position in that file where each document
begins (and where the last one ends), and the 64-bit document ids. A small table lists the
files; the place of each file in the whole sequence comes from prefix sums over it.

A repeated task writes files under new names, and only those of the attempt that succeeded
are listed, so lost executors and speculative copies do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.bpe_transducer import text_blocks
from seriesmart.llm.chunks import tokenizer_encoder
from seriesmart.llm.tables import stored

#: Stands for a null document id, which sorts first.
NO_ID = -(1 << 63)


def _writer(
    folder: str, tokenizer: str, end_id: int, dtype: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer, dtype, True)
        end = np.array([end_id], dtype).tobytes()
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        docs, tokens = 0, 0
        with (store.open_output_stream(f"{path}/{name}.tokens") as ids,
              store.open_output_stream(f"{path}/{name}.offsets") as offsets,
              store.open_output_stream(f"{path}/{name}.docs") as keys):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                keys.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for _, block in text_blocks(batch, 1):
                    encoded = [x + end for x in encoder(block)]
                    ends = tokens + np.cumsum([len(x) for x in encoded]) // np.dtype(dtype).itemsize
                    ids.write(b"".join(encoded))
                    offsets.write(ends.astype("<i8").tobytes())
                    docs, tokens = docs + len(block), int(ends[-1])
        yield pa.RecordBatch.from_pydict({
            "part": [TaskContext.get().partitionId()], "file": [f"{folder}/{name}"], "docs": [docs], "tokens": [tokens]})

    return rows


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
    dtype: str = "<u2",
) -> DataFrame:
    """Write the files below `folder` and return their table: part, file, docs, tokens, base.

    `folder` must be reachable by every executor, and so must `tokenizer`, a tokenizer file.
    `dtype` is a little-endian unsigned type that holds every id. Null texts count as empty
    and hold only the end id; rows that repeat an id stand next to each other; an empty table
    gives no documents.
    """
    ordered = docs.select(F.col(doc_id).cast("long"), text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    files = stored(
        ordered.mapInArrow(_writer(folder, tokenizer, end_id, dtype), "part long, file string, docs long, tokens long"),
        "token-files",
    )
    # One row for each file: few enough for one ordered pass.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def open_tokens(file: str, dtype: str = "<u2") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, offsets and document ids of one file of the table, mapped into memory where the
    storage is a mounted folder and read otherwise."""
    def load(kind: str, of: str) -> np.ndarray:
        store, path = FileSystem.from_uri(f"{file}.{kind}")
        if urlparse(file).scheme in ("", "file"):
            size = store.get_file_info(path).size
            return np.memmap(path, of, "r") if size else np.zeros(0, of)
        with store.open_input_file(path) as data:
            return np.frombuffer(data.read(), of)

    return load("tokens", dtype), load("offsets", "<i8"), load("docs", "<i8")


def read_token_files(files: DataFrame, doc_id: str = "doc_id", dtype: str = "<u2") -> DataFrame:
    """One row for each document in the files: `doc_id`, start (ids of all documents before
    it), n_tokens and ids_crc32, over the ids as little-endian unsigned 32-bit integers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = open_tokens(row["file"], dtype)
                sums = [crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(docs), mask=docs == NO_ID), pa.array(offsets[:-1] + row["base"]),
                     pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    [doc_id, "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "base").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(rows, f"`{doc_id}` long, start long, n_tokens long, ids_crc32 long")
