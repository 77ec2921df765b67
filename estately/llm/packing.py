"""Pack documents into training sequences so that a sequence holds documents alike.

Each document becomes a hashed word vector, projected to four dimensions. Its place on a Hilbert
curve through that space is one number, and numbers near each other mean vectors near each other.
Documents are range-sorted by it and packed one after the other along the curve: a
sequence is full before the next begins, and a document that doesn't fit goes on in the
next. What remains at the end of a range fills sequences whose lengths are powers of two, so
nothing is padded.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.llm.tokens import encoder
from estately.llm.words import SLICE_BYTES, find_words, slices, texts_of

SEQUENCE_TOKENS = 2048
_DIMENSIONS, _BITS = 4, 8


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (rows of integers below ``2 ** bits``) on the Hilbert curve.

    From the highest bit down, the part of space that a point lies in reflects or swaps the axes for
    the finer bits (Skilling's transform); the axes' bits then interleave in Gray code.
    """
    x = points.astype(np.int64).copy()
    n = x.shape[1]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            inside = (x[:, i] & q) != 0
            swap = np.where(inside, 0, (x[:, 0] ^ x[:, i]) & (q - 1))
            x[:, 0] ^= np.where(inside, q - 1, swap)
            x[:, i] ^= swap
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[:, n - 1] & q, q - 1, 0)
    x ^= turn[:, None]
    index = np.zeros(len(x), np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[:, i] >> b & 1)
    return index


def curve_places(texts: pa.Array) -> np.ndarray:
    """Each text's place on the curve; texts without words lie in the middle of the space."""
    words = find_words(texts)
    hashes = words.hashes(lower=True)
    n = np.maximum(words.counts, 1)
    sums = [np.concatenate([[0], np.cumsum((hashes >> np.uint64(j) & np.uint64(1)).astype(np.int32), dtype=np.int64)])
            for j in range(_DIMENSIONS)]
    share = np.stack([s[words.first[1:]] - s[words.first[:-1]] for s in sums], axis=1) / n[:, None]
    share[words.counts == 0] = 0.5
    spread = 1 / (1 + np.exp(-12 * (share - 0.5)))
    return hilbert_index((spread * ((1 << _BITS) - 1)).astype(np.int64), _BITS)


def _place(texts: pa.Array) -> pa.Array:
    batch = pa.record_batch([texts_of(texts)], ["text"])
    parts = [curve_places(part.column("text")) for part in slices(batch, limit=SLICE_BYTES)]
    return pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64))


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(vocabulary).encode, struct.pack("<I", end_id)
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    sequence, used, rows = TaskContext.get().partitionId() << 40, 0, []
    open_rows: list[tuple] = []  # pieces of the sequence that isn't full yet
    kind = pa.int64()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        return pa.record_batch([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:6]),
                                pa.array(columns[6], pa.binary())], names)

    for whole in batches:
        kind = whole.schema.field("doc_id").type
        for batch in slices(whole):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")).to_pylist(), strict=True):
                ids = encode(text) + end
                total, at = len(ids) // 4, 0
                while at < total:
                    n = min(total - at, length - used)
                    open_rows.append((doc_id, at, n, total, sequence, used, ids[4 * at:4 * (at + n)]))
                    at, used = at + n, used + n
                    if used == length:
                        rows += open_rows
                        sequence, used, open_rows = sequence + 1, 0, []
            if rows:
                yield batch_of(rows)
                rows = []
    if open_rows:
        yield batch_of(list(_powers_of_two(open_rows, sequence, used)))


def _powers_of_two(rows: list[tuple], sequence: int, used: int) -> Iterator[tuple]:
    """Deal the pieces of an unfilled sequence out to sequences as long as powers of two."""
    room, offset = 1 << used.bit_length() - 1, 0
    for doc_id, start, n, total, _, _, ids in rows:
        at = 0
        while at < n:
            take = min(n - at, room - offset)
            yield doc_id, start + at, take, total, sequence, offset, ids[4 * at:4 * (at + take)]
            at, offset = at + take, offset + take
            if offset == room:
                used -= room
                sequence, offset, room = sequence + 1, 0, 1 << max(used.bit_length() - 1, 0)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every text of ``docs`` into sequences of at most ``length`` tokens (a power of two).

    One row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``, ``doc_tokens``
    (with ``end_id``, which follows every document), ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian 32-bit). Null and empty texts have the end id alone.
    Each row of ``docs`` is packed once, also if a ``doc_id`` repeats. Other columns are not read.
    """
    # Imported here: the function needs a Spark session's classes only when a job is built.
    from pyspark.sql.functions import arrow_udf
    place = arrow_udf(_place, "long")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = (docs.select("doc_id", "text", place("text").alias("place"))
               .repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", F.length("text")))
    return ordered.select("doc_id", "text").mapInArrow(
        functools.partial(_pack, vocabulary=vocabulary, end_id=end_id, length=length),
        f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
