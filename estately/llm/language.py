"""Language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence is bound into one vector: the
product of its letters' vectors, each shifted by its position. A text's profile bundles (adds up)
the vectors of all its sequences, and a language's prototype bundles the profiles of its texts. A text
has the language whose prototype is closest to its profile by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estately.llm.words import slices, texts_of

DIMENSIONS = 1024
UNKNOWN = "und"
_SYMBOLS = 64
_CHUNK_DOCS = 256
_tables: dict[str, np.ndarray] = {}


def _symbols() -> np.ndarray:
    """For each code point: 0 if it isn't a letter, else its symbol (other alphabets share symbols)."""
    if "symbols" not in _tables:
        table = np.zeros(0x110000, np.uint8)
        for code in range(0x32400):  # letters end below this code point
            if chr(code).isalpha():
                table[code] = code - 96 if 97 <= code <= 122 else 27 + code % (_SYMBOLS - 27)
        _tables["symbols"] = table
    return _tables["symbols"]


def _letters() -> np.ndarray:
    """The symbols' vectors, shifted by 2, 1 and 0 places."""
    if "letters" not in _tables:
        base = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
        _tables["letters"] = np.stack([np.roll(base, shift, axis=1) for shift in (2, 1, 0)])
    return _tables["letters"]


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Profiles of unit length, and which texts have a letter (others have a zero profile)."""
    lengths, codes = [], []
    for text in texts:
        codes.append(np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32))
        lengths.append(len(codes[-1]))
    symbol = _symbols()[np.concatenate(codes)]
    doc = np.repeat(np.arange(len(texts)), lengths)
    keep = symbol > 0
    lettered = np.bincount(doc[keep], minlength=len(texts)) > 0
    keep[1:] |= symbol[:-1] > 0  # one blank after each run of letters
    keep[np.cumsum(lengths) - lengths] = True
    symbol, doc = symbol[keep].astype(np.int64), doc[keep]
    inside = doc[2:] == doc[:-2]
    gram = (symbol[:-2] * _SYMBOLS ** 2 + symbol[1:-1] * _SYMBOLS + symbol[2:])[inside]
    doc = doc[2:][inside]
    seen = np.flatnonzero(np.bincount(gram, minlength=_SYMBOLS ** 3))
    place = np.zeros(_SYMBOLS ** 3, np.int64)
    place[seen] = np.arange(len(seen))
    number = np.bincount(doc * len(seen) + place[gram], minlength=len(texts) * len(seen))
    first, second, third = _letters()
    bound = first[seen // _SYMBOLS ** 2] * second[seen // _SYMBOLS % _SYMBOLS] * third[seen % _SYMBOLS]
    found = number.reshape(len(texts), len(seen)).astype(np.float32) @ bound.astype(np.float32)
    found[~lettered] = 0
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9), lettered


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for part in slices(whole):
            for at in range(0, part.num_rows, _CHUNK_DOCS):
                yield part.slice(at, _CHUNK_DOCS)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the profiles of this task's texts, for each language."""
    sums: dict[str, np.ndarray] = {}
    for batch in _chunks(batches):
        found, _ = profiles(texts_of(batch.column("text")).to_pylist())
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + found[langs == lang].sum(axis=0, dtype=np.float64)
    for lang, vector in sums.items():
        yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                               pa.array(vector)], ["lang", "dimension", "value"])


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """A prototype of unit length for each language of ``docs`` (``text``, ``lang``), learnt from all rows."""
    sums = (docs.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(_bundle, "lang string, dimension int, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value")))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():  # as many rows as languages times dimensions
        found.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["dimension"]] = row["value"]
    return {lang: found[lang] / max(np.linalg.norm(found[lang]), 1e-9) for lang in sorted(found)}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 at least) for every row of ``docs``.

    Only ``text`` is looked at. A text that is null or has no letter gets ``und`` and 0, and so does
    every text if there are no prototypes. Ties go to the first language in order.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    vectors = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            found, lettered = profiles(texts_of(batch.column("text")).to_pylist())
            cosine = found @ vectors.T
            cosine[:, -1] = -2
            best = np.where(lettered, cosine.argmax(axis=1), len(names) - 1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                  ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def fold_of(column: str, folds: int) -> Column:
    """A row's fold from 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return (F.crc32(F.col(column).cast("string").cast("binary")) % folds).cast("int")
