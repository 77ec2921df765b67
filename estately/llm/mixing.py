"""Mix the sources of a corpus to target weights, block by block.

Each source's documents form one stream of words, cut into fixed-length blocks. The mix is dealt
out in shards of a fixed number of slots. For each shard, a multinomial draw says how many slots
each source gets (the whole part of its expected number for certain, only the remainder by
chance, so that small sources too come near their targets). A source's slots are numbered
through all shards, and a pseudorandom permutation of its block indices, new for each
pass through the source, turns the number into a block. Slots and blocks are then joined by
source and index. No document is taken more often than the source is passed through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estately.llm.words import find_words, mix, slices, texts_of
from estately.session import checkpointed

BLOCK_WORDS = 64
SHARD_SLOTS = 8192
MAX_PASSES = 3


def permuted(index: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0..n-1`` (one for each seed) takes ``index``.

    A four-round Feistel network over the next even number of bits, applied again while the result
    lies outside the range.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2, 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, h, m, s = out[todo], half[todo], mask[todo], seed[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + s * np.uint64(2 * turn + 1) + np.uint64(turn)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"),
                                   pa.array(find_words(texts_of(batch.column("text"))).counts)],
                                  ["doc_id", "source", "size"])


def _draw(counts: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Slots of each source in one shard."""
    counts = counts.sort_values("place")
    slots, share = int(counts["slots"].iloc[0]), counts["share"].to_numpy()
    expected = slots * share / share.sum()
    sure = np.floor(expected + 1e-9)
    rest, odds = int(round(slots - sure.sum())), np.maximum(expected - sure, 0)
    if rest > 0:
        rng = np.random.default_rng([seed, int(counts["shard"].iloc[0])])
        sure += rng.multinomial(rest, odds / odds.sum() if odds.sum() > 0 else share / share.sum())
    return pd.DataFrame({"shard": counts["shard"], "place": counts["place"], "n": sure.astype(np.int64)})


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_passes: int) -> DataFrame:
    """One row per source: ``source``, ``place`` (by code point, null last), ``source_size``, ``target``.

    Sources share the corpus's size by ``weights`` (repeating). No target is above ``max_passes``
    times its source's size; what is above goes to the others by weight.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("most", F.lit(float(max_passes)) * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight, while a unit of weight gets more than that.
    full = F.col("most") / F.col("weight")
    order = Window.orderBy(full, "place")
    limits, open_weight = F.sum("most").over(order) - F.col("most"), F.sum("weight").over(order) - F.col("weight")
    every = Window.partitionBy()
    unit = (F.sum("source_size").over(every) - limits) / (F.sum("weight").over(every) - open_weight)
    sources = sources.withColumn("_unit", unit).withColumn("_full", full)
    level = F.min(F.when(F.col("_unit") <= F.col("_full"), F.struct("_full", "place", "_unit"))).over(every)["_unit"]
    return sources.select("source", "place", "source_size", "n_docs", "most",
                          F.least(F.col("most"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def _streams(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's source (by place) and its first word's number in the source's stream.

    A source's documents lie in cells by a hash of their id. Running sums go over its cells and, within
    a cell, over its documents, so that no task holds a whole source.
    """
    n_cells = F.greatest(F.lit(256), F.ceil(F.col("n_docs") / 2000)).cast("long")
    cells = (sizes.join(F.broadcast(sources.select("source", "place", "n_docs")), sizes["source"].eqNullSafe(sources["source"]))
             .select("doc_id", "size", "place", F.pmod(F.xxhash64("doc_id"), n_cells).alias("cell")))
    totals = cells.groupBy("place", "cell").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("place").orderBy("cell")) - F.col("total")
    begins = totals.select("place", "cell", before.alias("begin"))
    within = F.sum("size").over(Window.partitionBy("place", "cell").orderBy("doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    return (cells.withColumn("within", F.coalesce(within, F.lit(0))).join(begins, ["place", "cell"])
            .select("doc_id", "size", "place", (F.col("begin") + F.col("within")).alias("begin")))


def mix_blocks(sizes: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
               max_passes: int = MAX_PASSES, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix's slots and the pieces of documents that make up the blocks.

    Slots: ``shard``, ``place`` (of the source), ``pass``, ``block``. Pieces: ``doc_id``, ``place``, ``block``,
    ``first_word``, ``n_words``.
    """
    from pyspark.sql.functions import arrow_udf

    def block_of(number: pa.Array, blocks: pa.Array, place: pa.Array) -> pa.Array:
        number, blocks = number.to_numpy(), blocks.to_numpy()
        passes = number // blocks
        return pa.array(permuted(number - passes * blocks, blocks, mix((place.to_numpy() * 1000003 + passes * 7919 + seed).astype(np.uint64))))

    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    # A source's last block may be short, so its slots follow from its own mean block length.
    some = (sources.where("target > 0").withColumn("blocks", blocks)
            .withColumn("share", F.col("target") * F.col("blocks") / F.col("source_size")))
    slots = F.round(F.sum("share").over(Window.partitionBy())).cast("long")
    shards = (some.withColumn("all_slots", F.greatest(slots, F.lit(1)))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.ceil(F.col("all_slots") / shard_slots).cast("long") - 1)))
              .select("shard", "place", "share",
                      F.least(F.lit(shard_slots), F.col("all_slots") - F.col("shard") * shard_slots).alias("slots")))
    drawn = shards.groupBy("shard").applyInPandas(lambda counts: _draw(counts, seed), "shard long, place int, n long")
    upto = F.sum("n").over(Window.partitionBy("place").orderBy("shard"))
    numbered = (drawn.withColumn("upto", upto).join(F.broadcast(some.select("place", "blocks")), "place")
                # Slots beyond the limit take nothing.
                .withColumn("from", F.col("upto") - F.col("n")).withColumn("upto", F.least("upto", F.col("blocks") * max_passes))
                .where("n > 0 and from < upto"))
    numbers = numbered.select("shard", "place", "blocks", F.explode(F.sequence("from", F.col("upto") - 1)).alias("number"))
    chosen = numbers.select("shard", "place", F.floor(F.col("number") / F.col("blocks")).alias("pass"),
                            arrow_udf(block_of, "long")("number", "blocks", "place").alias("block"))
    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    block = F.col("block") * block_words
    first = F.greatest(F.lit(0), block - begin)
    pieces = (_streams(sizes, sources).where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))))
              .select("doc_id", "place", "block", first.alias("first_word"),
                      (F.least(F.col("size"), block + block_words - begin) - first).alias("n_words")))
    return chosen, pieces


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (number of words; 0 for a null text)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return checkpointed(docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
                        .mapInArrow(_sizes, f"doc_id {id_type}, source string, size long"))


def taken_parts(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), **options: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a mix takes: documents' sizes, the sources' targets, and the parts taken.

    A part has ``doc_id``, ``first_word``, ``n_words`` and ``passes`` (how often the mix takes it).
    """
    sizes = document_sizes(docs)
    sources = checkpointed(source_targets(sizes, weights, options.get("max_passes", MAX_PASSES)))
    slots, pieces = mix_blocks(sizes, sources, **options)
    passes = checkpointed(slots.groupBy("place", "block").agg(F.count("*").alias("passes")))
    return sizes, sources, pieces.join(passes, ["place", "block"]).select("doc_id", "first_word", "n_words", "passes")


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken``.

    ``taken`` counts the words that the mix takes of the document, repeats included. ``doc_id`` must be
    distinct; a null source is a source of its own, last in order; null and empty texts have
    no words and are never taken. Columns other than doc_id, text and source are not read.
    """
    sizes, sources, parts = taken_parts(docs, weights)
    taken = parts.groupBy("doc_id").agg(F.sum(F.col("n_words") * F.col("passes")).alias("taken"))
    return (sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_size", "target").join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts made of the parts taken, pass by pass; neighbouring parts stay joined as they were."""
    for whole in batches:
        for batch in slices(whole):
            words = find_words(texts_of(batch.column("text")))
            texts = []
            for i, parts in enumerate(batch.column("parts").to_pylist()):
                runs: list[list[int]] = []
                for turn in range(1, max(p["passes"] for p in parts) + 1):
                    last = None
                    for part in sorted((p for p in parts if p["passes"] >= turn), key=lambda p: p["first_word"]):
                        if part["first_word"] == last:
                            runs[-1][1] += part["n_words"]
                        else:
                            runs.append([part["first_word"], part["n_words"]])
                        last = part["first_word"] + part["n_words"]
                base = words.first[i]
                texts.append(b"\n".join(words.data[words.starts[base + at]:words.ends[base + at + n - 1]].tobytes()
                                        for at, n in runs).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "mixed"])


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``docs`` with texts as the mix takes them.

    A text has the parts taken in the first pass through its source, then those taken again in the second
    and third. Documents of which nothing is taken go. All columns stay.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = (taken_parts(docs, weights)[2].groupBy("doc_id")
             .agg(F.collect_list(F.struct("first_word", "n_words", "passes")).alias("parts")))
    texts = (docs.select("doc_id", "text").join(parts, "doc_id").select("doc_id", "text", "parts")
             .mapInArrow(_assemble, f"doc_id {id_type}, mixed string"))
    return docs.join(texts, "doc_id").withColumn("text", F.col("mixed")).select(*docs.columns)
