"""Passages of fifty words or more that occur in several documents.

A sparse suffix array over words. Of every fifty-word window, the suffix that begins at the
window's minimiser (the sixteen-word run with the smallest hash) is retained, about one suffix
in eighteen words; equal passages retain the same suffixes. Suffixes are brought together by
their first sixteen words, and only those that meet an equal neighbour in another place go
on. Such a suffix is extended left and right over all the windows that chose it. If every
neighbour has the same extension, the whole of it repeats; otherwise its windows are compared
one by one, so a match ends at the very word where the documents part.

The earliest occurrence of a window (smallest ``doc_id``, then position) is its original, and the
rest are copies. Removing the copies therefore never removes the last occurrence of anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.llm.storage import stored
from estately.llm.words import Words, find_words, mix, powers, slices, texts_of
from estately.session import checkpointed

PASSAGE_WORDS = 50
SUFFIX_WORDS = 16
_BASE = 0xC2B2AE3D27D4EB4F


class _Runs:
    """Hashes of any run of words, from one pass of running sums."""

    def __init__(self, hashes: np.ndarray):
        up, self.down = powers(_BASE, len(hashes) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - begin).astype(np.uint64)
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + length)


def _window_starts(words: Words) -> np.ndarray:
    n = np.maximum(words.counts - PASSAGE_WORDS + 1, 0)
    return np.repeat(words.first[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _minimisers(runs: _Runs, n_words: int, windows: np.ndarray) -> np.ndarray:
    """For each window, the place of its sixteen-word run with the smallest hash (leftmost if tied)."""
    begin = np.arange(n_words - SUFFIX_WORDS + 1)
    bits = np.uint64(max(24, int(n_words).bit_length()))
    least = (runs.hashes(begin, begin + SUFFIX_WORDS) >> bits << bits) | begin.astype(np.uint64)
    span, wanted = 1, PASSAGE_WORDS - SUFFIX_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least[windows] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Retained suffixes: their first words, the windows that chose them, and that whole extent."""
    for whole in batches:
        for batch in slices(whole):
            words = find_words(texts_of(batch.column("text")))
            windows = _window_starts(words)
            if not len(windows):
                continue
            runs = _Runs(words.hashes())
            place = _minimisers(runs, len(words.starts), windows)
            doc = np.searchsorted(words.first, windows, "right") - 1
            new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])]))
            first, last = windows[new], windows[np.append(new[1:], len(windows)) - 1]
            place, doc = place[new], doc[new]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(doc)),
                 pa.array(runs.hashes(place, place + SUFFIX_WORDS).view(np.int64)),
                 pa.array(mix(runs.hashes(first, last + PASSAGE_WORDS) + (place - first).astype(np.uint64)).view(np.int64)),
                 pa.array(first - words.first[doc]), pa.array(last - words.first[doc])],
                ["doc_id", "suffix", "extent", "first", "last"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window in the given ranges of each text."""
    for whole in batches:
        for batch in slices(whole):
            words = find_words(texts_of(batch.column("text")))
            runs = _Runs(words.hashes())
            ranges = batch.column("ranges")
            doc = np.repeat(np.arange(batch.num_rows), np.diff(ranges.offsets.to_numpy()))
            flat = ranges.flatten()
            first, last = (flat.field(k).to_numpy() for k in (0, 1))
            n = last - first + 1
            at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
            doc = np.repeat(doc, n)
            begin = at + words.first[doc]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(doc)), pa.array(at),
                                   pa.array(runs.hashes(begin, begin + PASSAGE_WORDS).view(np.int64))],
                                  ["doc_id", "first", "window"])


def _shared(places: DataFrame, key: str, *more) -> DataFrame:
    """Keys that occur in several documents, with their earliest place."""
    return checkpointed(places.groupBy(key)
                        .agg(F.min(F.struct("doc_id", "first")).alias("original"), F.max("doc_id").alias("_last"), *more)
                        .where("original.doc_id != _last").drop("_last"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows that also occur in another document.

    Columns: ``doc_id``, ``first`` and ``last`` (word positions at which the run's first and last
    window begin) and ``copy`` (false where this is the earliest occurrence).
    """
    texts = docs.select("doc_id", "text").where("text is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    suffixes = stored(texts.mapInArrow(
        _suffixes, f"doc_id {id_type}, suffix long, extent long, first long, last long"))
    shared = _shared(suffixes, "suffix", (F.min("extent") == F.max("extent")).alias("alike"))
    here = F.struct("doc_id", "first")
    met = checkpointed(suffixes.join(shared, "suffix")
                       .select("doc_id", "first", "last", (F.col("original") != here).alias("copy"), "alike"))
    ranges = met.where("not alike").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    windows = stored(texts.join(ranges, "doc_id").select("doc_id", "text", "ranges")
                     .mapInArrow(_windows, f"doc_id {id_type}, first long, window long"))
    return (met.where("alike").select("doc_id", "first", "last", "copy")
            .unionByName(windows.join(_shared(windows, "window"), "window")
                         .select("doc_id", "first", F.col("first").alias("last"),
                                 (F.col("original") != here).alias("copy"))))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of windows that overlap or touch into passages, and count their copied words."""
    for batch in batches:
        out = {"doc_id": [], "start_word": [], "n_words": [], "copied": []}
        for doc_id, runs in zip(batch.column("doc_id").to_pylist(), batch.column("runs"), strict=True):
            first, last, copy = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            spans = _merge(first, last + PASSAGE_WORDS)
            copies = _merge(first[copy], last[copy] + PASSAGE_WORDS)
            inside = np.searchsorted(spans[:, 0], copies[:, 0], "right") - 1
            for i, (begin, end) in enumerate(spans.tolist()):
                out["doc_id"].append(doc_id)
                out["start_word"].append(begin)
                out["n_words"].append(end - begin)
                out["copied"].append([{"start_word": a, "n_words": b - a} for a, b in copies[inside == i].tolist()])
        kind = pa.list_(pa.struct([("start_word", pa.int64()), ("n_words", pa.int64())]))
        yield pa.record_batch([pa.array(out["doc_id"], batch.schema.field("doc_id").type),
                               pa.array(out["start_word"], pa.int64()), pa.array(out["n_words"], pa.int64()),
                               pa.array(out["copied"], kind)], list(out))


def _merge(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]])) if len(begin) else np.empty(0, int)
    return np.stack([begin[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end[:0]], axis=1)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of fifty words or more that another document has as well.

    Columns: ``doc_id``, ``start_word`` (from 0), ``n_words``, and ``copied``, the parts of it (start and
    number of words) that occur earlier. White space doesn't count, and letter case does.
    Null and short texts have no passage, and a passage that repeats only within one document
    isn't reported. Other columns of ``docs`` are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "copy")).alias("runs"))
    return runs.mapInArrow(_passages, f"doc_id {id_type}, start_word long, n_words long, "
                                      "copied array<struct<start_word: long, n_words: long>>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            column = texts_of(batch.column("text"))
            words = find_words(column)
            data, texts, left = words.data, column.to_pylist(), words.counts.copy()
            for i, parts in enumerate(batch.column("copied").to_pylist()):
                if not parts:
                    continue
                keep, at, stop = [], words.bounds[i], words.bounds[i + 1]
                for part in sorted(parts, key=lambda p: p["start_word"]):
                    begin = words.first[i] + part["start_word"]
                    end = begin + part["n_words"]
                    keep.append(data[at:words.starts[begin]].tobytes())
                    at = words.starts[end] if end < words.first[i + 1] else stop
                    left[i] -= part["n_words"]
                keep.append(data[at:stop].tobytes())
                texts[i] = b"".join(keep).decode()
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(left)],
                                  ["doc_id", "text", "words_left"])


def without_copied_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that occur earlier in another place.

    ``docs`` needs ``doc_id`` (distinct), ``text`` and may have any other columns, which stay. A document
    of which nothing is left goes; documents without copied passages stay as they are.
    """
    copied = (repeated_passages(docs).select("doc_id", F.explode("copied").alias("part"))
              .groupBy("doc_id").agg(F.collect_list("part").alias("copied")))
    copied = checkpointed(copied)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    changed = (docs.select("doc_id", "text").join(copied, "doc_id").select("doc_id", "text", "copied")
               .mapInArrow(_cut, f"doc_id {id_type}, text string, words_left long"))
    changed = checkpointed(changed).select("doc_id", F.struct("text", "words_left").alias("_changed"))
    joined = docs.join(changed, "doc_id", "left").where("_changed is null or _changed.words_left > 0")
    text = F.when(F.col("_changed").isNull(), F.col("text")).otherwise(F.col("_changed.text"))
    return joined.withColumn("text", text).select(*docs.columns)
