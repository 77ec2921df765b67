"""Phrases whose words stand together far more often than chance would have it.

Phrases grow word by word. All frequent phrases of one length are a trie held in two arrays, in which every
position of a text takes a step at the same time, word after word. A longer phrase can only be frequent where the
phrases at two neighbouring positions both are, so only these are counted on. Tasks count by slices of text and Spark sums up.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estately.llm.storage import stored
from estately.llm.words import Words, mix, slices, text_bytes, texts_of, words_in

NO_LANGUAGE = "und"
#: Phrases in one trie; more of them are looked up in several passes over the texts.
TRIE_PHRASES = 1 << 20
_SLICE_BYTES = 8 << 20
#: Slots among which a state looks for room before it gets new ones.
_SEARCHED = 4096
#: Signs and line breaks that no phrase reaches over.
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[10, 11, 12, 13, *b".,;:!?"]] = True


class Trie:
    """Phrases of one length as a double array: ``base[state] + word`` is the next state if ``owner`` has ``state`` there.

    ``phrases`` has a row of word keys for each phrase and ``ids`` the number that stands for it.
    """

    def __init__(self, phrases: np.ndarray, ids: np.ndarray, whole: bool = True):
        self.whole = whole
        self.words = np.unique(phrases)
        codes = np.searchsorted(self.words, phrases)
        room = len(self.words) + 2 * phrases.size + 2
        self.base, self.owner = np.zeros(room, np.int64), np.full(room, -1, np.int64)
        self.owner[0] = -2  # the root is nobody's next state
        self.low = 0  # where to look for slots for several next words
        at = np.zeros(len(phrases), np.int64)
        for column in codes.T:
            at = self._add(at, column)
        self.ids = np.full(len(self.base), -1, np.int64)
        self.ids[at] = ids

    def _add(self, at: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Add the next word of every phrase; ``at`` has the state that each has reached."""
        n = len(self.words)
        steps, back = np.unique(at * n + column, return_inverse=True)
        states, words = steps // n, steps % n
        first = np.flatnonzero(np.r_[True, states[1:] != states[:-1]]) if len(states) else np.empty(0, np.int64)
        size = np.diff(np.r_[first, len(states)])
        for i in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)]:
            self._place(states[first[i]], words[first[i]:first[i] + size[i]])
        single = first[size == 1]
        self._grow(np.count_nonzero(self.owner != -1) + len(single))
        free = np.flatnonzero(self.owner == -1)[:len(single)]
        self.base[states[single]] = free - words[single]
        self.owner[free] = states[single]
        return (self.base[states] + words)[back]

    def _place(self, state: int, words: np.ndarray) -> None:
        """Find slots for several next words, which lie as far apart as the words do."""
        apart = words - words[0]
        while True:
            self._grow(self.low + _SEARCHED + int(apart[-1]) + 1)
            free = self.low + np.flatnonzero(self.owner[self.low:self.low + _SEARCHED] == -1)
            for some in np.array_split(free, 1 + (len(free) * len(words) >> 16)):
                fits = (self.owner[some[:, None] + apart] == -1).all(axis=1)
                if fits.any():
                    start = some[np.argmax(fits)]
                    self.base[state] = start - words[0]
                    self.owner[start + apart] = state
                    return
            self.low += _SEARCHED  # what is free there is left to states with one next word

    def _grow(self, size: int) -> None:
        """Have ``size`` slots at least."""
        if size > len(self.owner):
            more = max(size - len(self.owner), len(self.owner) // 4)
            self.base, self.owner = np.r_[self.base, np.zeros(more, np.int64)], np.r_[self.owner, np.full(more, -1)]

    def find(self, keys: np.ndarray, length: int) -> np.ndarray:
        """The id of the phrase that begins at each word of a text, or -1."""
        code = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[code] == keys
        state = np.zeros(max(0, len(keys) - length + 1), np.int64)
        for depth in range(length):
            here = slice(depth, depth + len(state))
            following = self.base[state] + code[here]
            inside = known[here] & (state >= 0) & (following > 0) & (following < len(self.owner))
            following[~inside] = 0
            state = np.where(self.owner[following] == state, following, -1)
        return np.where(state > 0, self.ids[state], -1)


@dataclass
class _Text:
    """The words of some texts: ``keys`` stand for a word in its language, ``piece`` counts pieces."""

    words: Words
    keys: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    names: list[str]


def _read(batch: pa.RecordBatch) -> _Text:
    data, bounds = text_bytes(texts_of(batch.column("text")))
    ends = _ENDS_PIECE[data]
    words = words_in(np.where(ends, np.uint8(32), data), bounds)
    names = [NO_LANGUAGE if name is None else name for name in batch.column("lang").to_pylist()]
    known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(names)}
    doc = words.doc()
    lang = np.array([known[name] for name in names], np.uint64)[doc]
    piece = np.cumsum(ends)[words.starts] + doc if len(doc) else doc
    return _Text(words, mix(words.hashes(lower=True) ^ lang), piece, doc, names)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, limit=_SLICE_BYTES)):
        text = _read(batch)
        keys, at, n = np.unique(text.keys, return_index=True, return_counts=True)
        starts, size = text.words.starts[at], (text.words.ends - text.words.starts)[at]
        offsets = np.r_[0, np.cumsum(size)]
        letters = text.words.data[np.repeat(starts - offsets[:-1], size) + np.arange(offsets[-1])]
        letters = letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
        word = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
        lang = pa.array([text.names[i] for i in text.lang[at]], pa.string())
        yield pa.record_batch([pa.array(keys.view(np.int64)), lang, word, pa.array(n)], ["key", "lang", "word", "n"])


def _count_longer(batches: Iterator[pa.RecordBatch], trie: Broadcast, length: int) -> Iterator[pa.RecordBatch]:
    """Count phrases one word longer than the trie's ``length``: an id of the trie and the key of the word after it."""
    trie = trie.value
    for batch in (part for whole in batches for part in slices(whole, limit=_SLICE_BYTES)):
        text = _read(batch)
        found = trie.find(text.keys, length)
        if len(found) < 2:
            continue
        longer = (found[:-1] >= 0) & (text.piece[:-length] == text.piece[length:])
        if trie.whole:
            longer &= found[1:] >= 0
        at = np.flatnonzero(longer)
        ids, last = found[at], text.keys[at + length]
        _, first, n = np.unique(mix(ids.astype(np.uint64)) ^ last, return_index=True, return_counts=True)
        yield pa.record_batch([pa.array(ids[first]), pa.array(last[first].view(np.int64)), pa.array(n)], ["id", "last", "n"])


def _tries(phrases: DataFrame) -> Iterator[Trie]:
    """The tries of a table of phrases, one at a time."""
    parts = -(-phrases.count() // TRIE_PHRASES)
    for part in range(parts):
        table = phrases.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "path").toArrow()
        paths = table.column("path").combine_chunks().flatten().to_numpy().view(np.uint64)
        if len(table):
            yield Trie(paths.reshape(len(table), -1), table.column("id").to_numpy(), whole=parts == 1)


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more in a language.

    Returns them (``lang``, ``phrase``, ``words``, ``n``) and the number of all words of each ``lang`` (``total``).
    """
    texts, context = docs.select("text", "lang"), docs.sparkSession.sparkContext
    words = stored(texts.mapInArrow(_count_words, "key long, lang string, word string, n long")
                   .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
    frequent = words.where(F.col("n") >= min_count)
    phrases = stored(frequent.select(F.monotonically_increasing_id().alias("id"), F.array("key").alias("path"), "lang",
                                     F.array("word").alias("words"), "n"))
    last_words, found = phrases.select(F.col("path")[0].alias("last"), F.col("words")[0].alias("word")), phrases
    for length in range(1, max_words):
        counts = None
        for trie in _tries(phrases):
            shared = context.broadcast(trie)
            part = stored(texts.mapInArrow(functools.partial(_count_longer, trie=shared, length=length), "id long, last long, n long")
                          .groupBy("id", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
            shared.unpersist()
            counts = part if counts is None else counts.union(part)
        if counts is None:
            break
        phrases = stored(counts.join(phrases.drop("n"), "id").join(last_words, "last").select(
            F.monotonically_increasing_id().alias("id"), F.array_append("path", F.col("last")).alias("path"), "lang",
            F.array_append("words", F.col("word")).alias("words"), "n"))
        found = found.union(phrases)
    return (found.select("lang", F.array_join("words", " ").alias("phrase"), "words", "n"),
            words.groupBy("lang").agg(F.sum("n").alias("total")))


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts would by chance.

    Words are lower-cased (A-Z) and end at spaces and tabs; phrases don't reach over line breaks or ``.,;:!?``. Cut
    in two, a phrase that occurs ``a`` times among ``n`` words scores ``1000 * a * n / (l * r)``, rounded down, where its parts
    occur ``l`` and ``r`` times; the lowest score of all cuts counts (the first cut's, if equal). A phrase that never
    occurs outside a longer frequent one is left out. Ties go to the more frequent and then to the smaller phrase.

    One row per phrase: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. Documents without a
    language are one of their own (``und``); null and empty texts have no words; repeated rows count again. Words are told
    apart by 64-bit hashes.
    """
    found, totals = frequent_phrases(docs, min_count, max_words)
    size = F.size("words")

    def part(start, length) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    inner = found.where(size > 2).select("lang", "n", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"))
    phrases = found.where(size > 1).join(inner, ["lang", "phrase", "n"], "left_anti")
    cuts = (phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, size - F.col("cut")).alias("right")))
    counts = found.select("lang", "phrase", "n")
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(totals.withColumnRenamed("total", "n"), "lang")
            .repartition("lang", "phrase"))  # else one task would score all phrases of a language
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
