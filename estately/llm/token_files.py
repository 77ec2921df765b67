"""Token ids of a corpus in compact binary files, and back.

A token file holds whole documents in ascending ``doc_id`` order::

    magic "IDP1" | documents u32 | blocks u32 | ids in a block u32
    doc_id i64 for each document | number of ids u64 for each document
    chunk index: the compressed size u32 of each of the four planes, for each block
    the planes

All ids of the file form one stream, cut into blocks of a fixed number of ids (the last one may be
shorter). A block's 32-bit ids are transposed into four byte planes, lowest bytes first, and
each plane is compressed by itself with zstandard: high bytes, which hardly vary, then
shrink to almost nothing. The chunk index lets a reader fetch single blocks.

Files are stored as rows of a Parquet table, so that Spark's commit protocol covers them: a lost
executor or a repeated task leaves neither half a file nor a second copy.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.llm.tokens import encoder
from estately.llm.words import slices, texts_of
from estately.session import new_run_dir

BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 20
_HEAD = struct.Struct("<4sIII")


def pack_file(doc_ids: list[int], encoded: list[bytes], block_ids: int = BLOCK_IDS) -> bytes:
    """One token file from each document's ids (little-endian 32-bit)."""
    ids = np.frombuffer(b"".join(encoded), np.uint8).reshape(-1, 4)
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(plane.tobytes()) for at in range(0, len(ids), block_ids) for plane in ids[at:at + block_ids].T]
    head = _HEAD.pack(b"IDP1", len(doc_ids), len(planes) // 4, block_ids)
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), np.array([len(e) // 4 for e in encoded], "<u8").tobytes(),
                     np.array([len(p) for p in planes], "<u4").tobytes(), *planes])


def unpack_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a token file: their ids, their numbers of token ids, and all token ids."""
    magic, n_docs, n_blocks, block_ids = _HEAD.unpack_from(content)
    if magic != b"IDP1":
        raise ValueError("not a token file")
    at = _HEAD.size
    doc_ids = np.frombuffer(content, "<i8", n_docs, at)
    lengths = np.frombuffer(content, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
    at += 16 * n_docs
    sizes = np.frombuffer(content, "<u4", 4 * n_blocks, at)
    at += sizes.nbytes
    ends = at + np.cumsum(sizes, dtype=np.int64)
    ids = np.empty((int(lengths.sum()), 4), np.uint8)
    decompress = zstandard.ZstdDecompressor().decompress
    for i, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist(), strict=True)):
        block, plane = divmod(i, 4)
        ids[block * block_ids:(block + 1) * block_ids, plane] = np.frombuffer(decompress(content[end - size:end]), np.uint8)
    return doc_ids, lengths, ids.reshape(-1).view("<u4")


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(vocabulary).encode, struct.pack("<I", end_id)
    part, before, held, doc_ids, encoded = TaskContext.get().partitionId(), 0, 0, [], []

    def written() -> pa.RecordBatch:
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([held], pa.int64()),
                                pa.array([pack_file(doc_ids, encoded)], pa.binary())],
                               ["part", "ids_before", "n_ids", "content"])

    for whole in batches:
        for batch in slices(whole):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                encoded.append(encode(text) + end)
                held += len(encoded[-1]) // 4
                if held >= FILE_IDS:
                    yield written()
                    before, held, doc_ids, encoded = before + held, 0, [], []
    if doc_ids:
        yield written()


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int) -> str:
    """Encode every text of ``docs`` and write token files; the result is their folder.

    ``docs`` needs ``doc_id`` (an integer, not null) and ``text``; a null text counts as empty, and every
    document gets ``end_id`` after its ids. Special tokens are not added. Each task writes
    the files of one range of ids; a file has about a million ids, or one longer document.
    """
    path = new_run_dir(docs.sparkSession, "token_files")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(functools.partial(_encode, vocabulary=vocabulary, end_id=end_id),
                        "part int, ids_before long, n_ids long, content binary")
     .write.option("compression", "uncompressed").parquet(path))
    return path


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, content in zip(batch.column("start").to_pylist(), batch.column("content"), strict=True):
            doc_ids, lengths, ids = unpack_file(content.as_py())
            ends = np.cumsum(lengths)
            for at in range(0, len(doc_ids), 256):
                part = slice(at, at + 256)
                first = ends[part][0] - lengths[part][0]
                bounds = np.append(first, ends[part]) - first
                data = ids[first:ends[part][-1]]
                yield pa.record_batch(
                    [pa.array(doc_ids[part]), pa.array(start + ends[part] - lengths[part]), pa.array(lengths[part]),
                     pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                           [None, pa.py_buffer(bounds * 4), pa.py_buffer(data)]).cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the token files of ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian 32-bit).
    """
    files = spark.read.schema("part int, ids_before long, n_ids long, content binary").parquet(path)
    # One row per writing task.
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier")))
    return (files.join(F.broadcast(parts), "part")
            .select((F.col("earlier") + F.col("ids_before")).alias("start"), "content")
            .mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids binary"))
