"""Log-probabilities of texts under a class-based bigram model of words.

Words fall into classes, and a word's probability is that of its class after the class before it,
times that of the word within its class. Classes come from exchange clustering, in two steps. First the
most frequent words, and groups of all other words by their ending, move one after the other to the class
that raises the likelihood of the corpus most, until none moves. Then every frequent word chooses again for
itself: Spark counts the classes next to each word, and tasks pick its best class. A rare word
keeps the class of its ending, so every word has a class.

Counts are taken over the whole training corpus. The table of word counts grows with the corpus and stays
distributed: texts look up their frequent words in a small table of bounded size, and the
others by a join. Only tables of bounded size (unit pairs, frequent words) come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.llm.words import Words, find_words, mix, slices, texts_of
from estately.session import checkpointed

#: Every task holds the counts of words that make up at least one in this many tokens, so of no more
#: words than this; the counts of all others are joined.
FREQUENT_SHARE = 1 << 20
#: Units of the first step: the end of a text, single words, and groups of words by ending.
SINGLE_WORDS, ENDINGS = 512, 511
UNITS = 1 + SINGLE_WORDS + ENDINGS
CLASSES = 64
SWEEPS = 8
#: How often every frequent word may choose its class again.
TURNS = 2
#: Counts of a word's neighbours: classes before it, classes after it, and the word itself.
_SLOTS = 2 * CLASSES + 1
_END = np.uint64(0x5851F42D4C957F2D)
_HELD_COUNTS = 1_500_000


@dataclass
class ClassModel:
    """What scoring needs; all arrays have bounded sizes."""

    frequent: np.ndarray   # hashes of frequent words, ascending
    counts: np.ndarray     # their counts
    word_class: np.ndarray  # their classes
    ending_class: np.ndarray  # classes of all other words by ending, after that of a text's end
    transition: np.ndarray  # log10 probability of a class (column) after another (row)
    emission: np.ndarray    # log10 of each class's smoothed number of words
    n_tokens: int
    n_words: int


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings (-1: the end) of all texts' tokens, and each text's first token."""
    first = words.first + np.arange(len(words.first))
    place = np.arange(len(words.starts)) + words.doc()
    hashes = np.full(first[-1], _END)
    hashes[place] = words.hashes(lower=True)
    ending = np.zeros(len(words.starts), np.int64)
    for back in (1, 2, 3):
        at = words.ends - back
        letter = words.data[np.maximum(at, 0)].astype(np.int64)
        letter += 32 * ((letter >= 65) & (letter <= 90))
        ending = ending * 257 + np.where(at >= words.starts, letter + 1, 0)
    endings = np.full(first[-1], -1)
    endings[place] = (mix(ending.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, endings, first


def _lookup(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the ascending ``keys``, and which hashes are there."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return at, keys[at] == hashes


def _units(single: np.ndarray, single_unit: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    units = np.where(endings < 0, 0, 1 + SINGLE_WORDS + endings)
    at, found = _lookup(single, hashes)
    units[found] = single_unit[at[found]]
    return units


def _classes(frequent: np.ndarray, word_class: np.ndarray, ending_class: np.ndarray, hashes: np.ndarray,
             endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each token, its place among the frequent words, and whether it is one."""
    at, found = _lookup(frequent, hashes)
    classes = ending_class[endings + 1]
    classes[found] = word_class[at[found]]
    return classes, at, found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, endings, n = map(np.concatenate, zip(*held, strict=True))
        word, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        return word, endings[first], np.bincount(place, n).astype(np.int64)

    def rows(word: np.ndarray, ending: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(word.view(np.int64)), pa.array(ending.astype(np.int32)), pa.array(n)],
                               ["word", "ending", "n"])

    for whole in batches:
        for batch in slices(whole):
            hashes, endings, _ = _tokens(find_words(texts_of(batch.column("text"))))
            word, first, n = np.unique(hashes, return_index=True, return_counts=True)
            held.append((word, endings[first], n))
            if sum(len(h[0]) for h in held) > _HELD_COUNTS:
                held = [merged()]
                if len(held[0][0]) > _HELD_COUNTS // 2:
                    yield rows(*held[0])
                    held = []
    if held:
        yield rows(*merged())


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _move(joint: np.ndarray, unit_class: int, right: np.ndarray, left: np.ndarray, self_pairs: float, sign: int) -> None:
    """Add a unit's pairs to a class of ``joint`` (``sign`` 1), or take them away (-1)."""
    joint[unit_class] += sign * right
    joint[:, unit_class] += sign * left
    joint[unit_class, unit_class] += sign * self_pairs


def _gains(joint: np.ndarray, right: np.ndarray, left: np.ndarray, self_pairs: float) -> np.ndarray:
    """Log-likelihood that a unit brings to each class of ``joint``, which doesn't hold the unit.

    ``right`` and ``left`` count its neighbours after and before it by class, without itself.
    """
    diagonal = joint.diagonal()
    base = _h(joint)
    gain = ((_h(joint + right) - base).sum(axis=1) - _h(diagonal + right) + (_h(joint + left[:, None]) - base).sum(axis=0)
            - _h(diagonal + left) + _h(diagonal + right + left + self_pairs) + _h(diagonal))
    rows, columns = joint.sum(axis=1) + left, joint.sum(axis=0) + right
    return gain - (_h(rows + right.sum() + self_pairs) - _h(rows)) - (_h(columns + left.sum() + self_pairs) - _h(columns))


def likelihood(joint: np.ndarray) -> float:
    """Log-likelihood of a corpus by the counts of its class pairs, but for a part that no class changes."""
    return float(_h(joint).sum() - _h(joint.sum(axis=0)).sum() - _h(joint.sum(axis=1)).sum())


def exchange_classes(pairs: np.ndarray, n_classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of units from their bigram counts (a square matrix), by exchange clustering."""
    pairs = pairs.astype(np.float64)
    size = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    classes = np.empty(len(pairs), np.int64)
    classes[order] = np.arange(len(pairs)) % n_classes
    member = np.eye(n_classes)[classes]
    after, before = pairs @ member, (member.T @ pairs).T  # of each unit, by class
    joint = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for unit in order[size[order] > 0]:
            own, self_pairs = classes[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[own] -= self_pairs
            left[own] -= self_pairs
            _move(joint, own, right, left, self_pairs, -1)
            gain = _gains(joint, right, left, self_pairs)
            best = int(gain.argmax())
            if gain[best] <= gain[own] + 1e-6:
                best = own
            _move(joint, best, right, left, self_pairs, 1)
            if best != own:
                classes[unit], moved = best, moved + 1
                after[:, own] -= pairs[:, unit]
                after[:, best] += pairs[:, unit]
                before[:, own] -= pairs[unit]
                before[:, best] += pairs[unit]
        if not moved:
            break
    return classes


def _neighbours(texts: DataFrame, frequent: np.ndarray, word_class: np.ndarray, ending_class: np.ndarray) -> DataFrame:
    """Counts ``n`` of the classes next to each frequent word (``word``: its place; ``slot``: see ``_SLOTS``).

    Words from ``len(frequent)`` on stand for whole classes: their slots count the classes after them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, n = map(np.concatenate, zip(*held, strict=True))
            key, place = np.unique(keys, return_inverse=True)
            return key, np.bincount(place, n).astype(np.int64)

        def rows(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(key // _SLOTS), pa.array(key % _SLOTS), pa.array(n)], ["word", "slot", "n"])

        for whole in batches:
            for batch in slices(whole):
                hashes, endings, _ = _tokens(find_words(texts_of(batch.column("text"))))
                classes, at, found = _classes(frequent, word_class, ending_class, hashes, endings)
                before = np.roll(classes, 1)  # the last token is an end, which the first text follows
                word = at[found] * _SLOTS
                held.append(np.unique(np.concatenate([
                    word + before[found], word + CLASSES + np.roll(classes, -1)[found],
                    at[found & (hashes == np.roll(hashes, 1))] * _SLOTS + 2 * CLASSES,
                    (len(frequent) + before) * _SLOTS + classes]), return_counts=True))
                if sum(len(h[0]) for h in held) > 2 * _HELD_COUNTS:
                    held = [merged()]
                    if len(held[0][0]) > _HELD_COUNTS:
                        yield rows(*held[0])
                        held = []
        if held:
            yield rows(*merged())

    return (texts.mapInArrow(count, "word long, slot long, n long").repartition("word")
            .groupBy("word", "slot").agg(F.sum("n").alias("n")))


def _better_classes(neighbours: DataFrame, word_class: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """Each frequent word's best class while all others stay where they are.

    A word moves only if that gains more than naming its new class costs, so that words seen a few times
    don't follow chance.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = joint.copy()
        for batch in batches:
            moved, to = [], []
            for word, slots, n in zip(*(batch.column(name).to_pylist() for name in ("word", "slots", "n")), strict=True):
                near = np.bincount(slots, n, _SLOTS)
                own, self_pairs = word_class[word], near[-1]
                left, right = near[:CLASSES].copy(), near[CLASSES:-1].copy()
                left[own] -= self_pairs
                right[own] -= self_pairs
                _move(table, own, right, left, self_pairs, -1)
                gain = _gains(table, right, left, self_pairs)
                _move(table, own, right, left, self_pairs, 1)
                if gain.max() > gain[own] + np.log(CLASSES):
                    moved.append(word)
                    to.append(int(gain.argmax()))
            yield pa.record_batch([pa.array(moved, pa.int64()), pa.array(to, pa.int64())], ["word", "class"])

    moves = (neighbours.where(F.col("word") < len(word_class)).groupBy("word")
             .agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("n"))
             .mapInArrow(choose, "word long, class long").toPandas())
    better = word_class.copy()
    better[moves["word"].to_numpy(np.int64)] = moves["class"].to_numpy(np.int64)
    return better


def learn(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all ``texts`` (column ``text``), and the count ``n`` of every ``word`` (by hash)."""
    texts = texts.select("text")
    counts = checkpointed(texts.mapInArrow(_count_words, "word long, ending int, n long")
                          .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    top = counts.where(F.col("n") * FREQUENT_SHARE >= (totals["n"] or 0)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    top["hash"] = top["word"].to_numpy(np.int64).view(np.uint64)
    by_hash = top.sort_values("hash")
    units = top[top["ending"] >= 0].head(SINGLE_WORDS).assign(unit=lambda t: np.arange(len(t)) + 1).sort_values("hash")
    single, single_unit = units["hash"].to_numpy(np.uint64), units["unit"].to_numpy(np.int64)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for whole in batches:
            for batch in slices(whole):
                hashes, endings, _ = _tokens(find_words(texts_of(batch.column("text"))))
                unit = _units(single, single_unit, hashes, endings)
                total += np.bincount(np.concatenate([[0], unit[:-1]]) * UNITS + unit, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    found = (texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))).toPandas()
    pairs = np.zeros(UNITS * UNITS, np.int64)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    pairs = pairs.reshape(UNITS, UNITS)
    unit_class = exchange_classes(pairs)

    frequent = by_hash["hash"].to_numpy(np.uint64)
    endings = by_hash["ending"].to_numpy(np.int64)
    ending_class = unit_class[np.concatenate([[0], np.arange(1 + SINGLE_WORDS, UNITS)])]
    word_class = unit_class[_units(single, single_unit, frequent, endings)]
    best = None
    for turn in range(TURNS + 1):
        neighbours = checkpointed(_neighbours(texts, frequent, word_class, ending_class))
        found = neighbours.where(F.col("word") >= len(frequent)).toPandas()
        joint = np.zeros((CLASSES, CLASSES))
        joint[found["word"].to_numpy(np.int64) - len(frequent), found["slot"].to_numpy(np.int64)] = found["n"]
        if best is not None and likelihood(joint) <= likelihood(best[0]):
            break  # words that moved at the same time got in each other's way
        best = joint, word_class
        if turn < TURNS:
            word_class = _better_classes(neighbours, word_class, joint)
    joint, word_class = best

    words_of = np.bincount(word_class, minlength=CLASSES)  # distinct training words in each class
    for row in counts.where(F.col("n") * FREQUENT_SHARE < (totals["n"] or 0)).groupBy("ending").count().collect():
        words_of[ending_class[row["ending"] + 1]] += row["count"]
    class_size = joint.sum(axis=0)
    alone = (class_size + 1) / (class_size.sum() + CLASSES)
    transition = np.log10((joint + 20 * alone) / (joint.sum(axis=1, keepdims=True) + 20))
    emission = np.log10(class_size + 0.5 * (words_of + 1))
    return ClassModel(frequent, by_hash["n"].to_numpy(np.int64), word_class, ending_class,
                      transition, emission, int(totals["n"] or 0), int(totals["words"])), counts


def score(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Scores of every text of ``docs`` (``doc_id``, distinct, and ``text``; null counts as empty).

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by word frequency alone) and ``score`` (by the class model). Both
    give a word not seen in training half a count.
    """
    names = ["doc_id", "word", "times", "n_tokens", "n_known", "known_log", "class_log"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(model.counts + 0.5)
        for whole in batches:
            for batch in slices(whole):
                hashes, endings, first = _tokens(find_words(texts_of(batch.column("text"))))
                classes, at, known = _classes(model.frequent, model.word_class, model.ending_class, hashes, endings)
                before = np.roll(classes, 1)  # a text follows an end, and the last token is one
                class_log = np.add.reduceat(model.transition[before, classes] - model.emission[classes], first[:-1])
                known_log = np.add.reduceat(np.where(known, log_counts[at] if len(log_counts) else 0.0, 0.0), first[:-1])
                n = batch.num_rows
                zeros = np.zeros(n)
                # A text's own row gets a key of its own, so that these rows spread evenly in the join.
                key = mix(hashes[first[:-1]] + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.record_batch(
                    [batch.column("doc_id"), pa.array(key.view(np.int64)), pa.array(zeros.astype(np.int64)), pa.array(np.diff(first)),
                     pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])), pa.array(known_log), pa.array(class_log)], names)
                rare = np.flatnonzero(~known)
                doc = np.searchsorted(first, rare, "right") - 1
                order = np.lexsort((hashes[rare], doc))
                doc, word = doc[order], hashes[rare][order]
                new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])])) if len(doc) else order
                times, n = np.diff(np.append(new, len(doc))), len(new)
                none, zeros = np.zeros(n, np.int64), np.zeros(n)
                yield pa.record_batch([batch.column("doc_id").take(pa.array(doc[new])), pa.array(word[new].view(np.int64)), pa.array(times),
                                       pa.array(none), pa.array(none), pa.array(zeros), pa.array(zeros)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        look_up, f"doc_id {id_type}, word long, times long, n_tokens long, n_known long, known_log double, class_log double")
    count = F.coalesce("n", F.lit(0))
    sums = (parts.join(counts.select("word", "n"), "word", "left").groupBy("doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"),
                 F.sum(F.col("n_known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
                 F.sum(F.col("known_log") + F.col("times") * F.log10(count + 0.5)).alias("word_log"),
                 F.sum("class_log").alias("class_log")))
    total = float(np.log10(model.n_tokens + 0.5 * (model.n_words + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", (F.col("word_log") - F.col("n_tokens") * total).alias("base_score"),
                       (F.col("word_log") + F.col("class_log")).alias("score"))
