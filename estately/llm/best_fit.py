"""Pack documents into as few training sequences as possible, cutting only those longer than a sequence.

A sequence is filled with the combination of pieces that leaves the least room (minimum bin slack): sums that the
lengths at hand can reach are bits of one integer, and the fullest sum's pieces are taken out before the next
sequence is filled. Only lengths matter for that, so the plan is made from how many pieces have each length, a table
as long as a sequence whatever the corpus, and each combination is repeated until one of its lengths runs out.
Spark then numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estately.llm.storage import stored
from estately.llm.tokens import ByteEncoder, encoder
from estately.llm.words import slices, texts_of

SEQUENCE_TOKENS = 1024


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(vocabulary, ByteEncoder).encode, struct.pack("<I", end_id)
    names = ["doc_id", "piece", "start", "length", "ids"]
    for whole in batches:
        for batch in slices(whole):
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), texts_of(batch.column("text")).to_pylist(), strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                cuts = [0, *range(total % length or length, total, length), total]
                rows += [(doc_id.as_py(), i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds, strict=True)], names)


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every text and ``end_id``, in pieces of at most ``length``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it), ``length`` and ``ids``
    (little-endian 32-bit). Only longer documents are cut, and only their first piece is shorter than ``length``. Null and
    empty texts have the end id alone; a repeated row is another document. Other columns aren't read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        functools.partial(_cut, vocabulary=vocabulary, end_id=end_id, length=length),
        f"doc_id {id_type}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Which lengths, and how many of each, fill ``room`` best; ``counts`` says how many there are.

    Longer lengths are tried first and win among equally full combinations, as short ones are easier to place later.
    """
    sums, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            some = min(some, left)
            steps.append((length, some, sums))
            sums |= sums << length * some & within
            left, some = left - some, 2 * some
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + some
            total -= length * some
    return taken


def packing_plan(counts: dict[int, int], room: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first number, first sequence, offset).

    Pieces of a length are numbered from 0. Those from ``first number`` up to that of the length's next row lie at
    ``offset`` of consecutive sequences.
    """
    counts = {n: c for n, c in counts.items() if c}
    used, sequence, rows = dict.fromkeys(counts, 0), 0, []
    while counts:
        longest = max(counts)
        rest = {n: c - (n == longest) for n, c in counts.items() if c > (n == longest)}
        chosen = fullest(rest, room - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[n] // c for n, c in chosen.items()), 0
        for length, some in sorted(chosen.items(), reverse=True):
            for _ in range(some):
                rows.append((length, used[length], sequence, offset))
                used[length], offset = used[length] + times, offset + length
            counts[length] -= some * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _look_up(lengths: pa.Array, numbers: pa.Array, plan: np.ndarray) -> pa.Array:
    length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
    row = plan[np.searchsorted(plan[:, 0] << 48 | plan[:, 1], length << 48 | number, "right") - 1]
    return pa.StructArray.from_arrays([pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence (``sequence_id``, from 0) and the place in it (``offset``) of each.

    A piece's column ``length`` is from 1 to the sequences' ``length``; a row with another one raises an error. All
    other columns are kept as they are. Sequences have no gaps.
    """
    # Imported here: the function needs a Spark session's classes only when a job is built.
    from pyspark.sql.functions import arrow_udf
    rows = stored(pieces.select(F.struct(*pieces.columns).alias("piece"), F.spark_partition_id().alias("part"),
                                F.monotonically_increasing_id().alias("id"))).withColumn("n", F.col("piece.length").cast("long"))
    counts = stored(rows.groupBy("n", "part").agg(F.count("*").alias("c")))
    if not counts.where(~F.coalesce(F.col("n").between(1, length), F.lit(False))).isEmpty():
        raise ValueError(f"pieces must have a length from 1 to {length}")
    plan = packing_plan({row["n"]: row["all"] for row in counts.groupBy("n").agg(F.sum("c").alias("all")).collect()}, length)
    earlier = Window.partitionBy("n").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("n", "part", F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("n", "part").orderBy("id")) - 1

    def look_up(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        return _look_up(lengths, numbers, plan)

    place = arrow_udf(look_up, "sequence_id long, offset long")
    placed = (rows.withColumn("number", number).join(before, ["n", "part"])
              .select("piece", place("n", F.col("number") + F.col("before")).alias("at")))
    kept = [F.col("piece")[name].alias(name) for name in pieces.columns if name not in ("sequence_id", "offset")]
    return placed.select(*kept, "at.sequence_id", "at.offset")
