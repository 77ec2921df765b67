"""Sequences filled by least slack: every id once, no gaps, and as few sequences as a search over all packings finds."""

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from estately.llm import best_fit


@pytest.fixture(scope="module")
def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def placed(rows: list, length: int) -> dict[int, int]:
    """Tokens in each sequence, after checking that its pieces follow each other."""
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert all(n <= length for n in filled.values())
    return filled


def test_every_id_is_packed_once(spark, docs, rows, byte_vocabulary):
    length = 256
    got = best_fit.pack(best_fit.document_pieces(docs.repartition(4), byte_vocabulary, 2, length), length).collect()
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in got if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert [r["length"] for r in pieces[1:]] == [length] * (len(pieces) - 1)
        assert b"".join(r["ids"] for r in pieces) == np.array(ids, "<u4").tobytes()
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:i]) for i in range(len(pieces))]
    assert len(placed(got, length)) <= sum(r["length"] for r in got) // length + 3  # few pieces, many longer than a half


def fewest(lengths: list[int], room: int) -> int:
    """The fewest sequences for a few pieces, by trying all subsets that can go with the longest."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    return 1 + min(fewest([n for i, n in enumerate(rest) if i not in chosen], room)
                   for k in range(len(rest) + 1) for chosen in combinations(range(len(rest)), k)
                   if first + sum(rest[i] for i in chosen) <= room)


def test_the_fullest_combination_is_found():
    rng = np.random.default_rng(5)
    for _ in range(200):
        lengths, room = rng.integers(1, 40, 8).tolist(), int(rng.integers(1, 90))
        taken = best_fit.fullest({n: lengths.count(n) for n in lengths}, room)
        best = max((sum(c) for k in range(9) for c in combinations(lengths, k) if sum(c) <= room), default=0)
        assert sum(n * c for n, c in taken.items()) == best and all(c <= lengths.count(n) for n, c in taken.items())


def test_few_pieces_need_hardly_more_than_the_fewest_sequences():
    rng, more = np.random.default_rng(6), 0
    for _ in range(60):
        lengths = sorted(rng.integers(1, 30, 8).tolist(), reverse=True)
        plan = best_fit.packing_plan({n: lengths.count(n) for n in lengths}, 32)
        more += plan[:, 2].max() + 1 - fewest(lengths, 32)
    assert more <= 3


def test_repeated_rows_wrong_lengths_and_other_columns(spark):
    pieces = spark.createDataFrame([(5, "a", "x")] * 300 + [(7, "b", None)] * 100, "length int, n string, offset string").repartition(3)
    got = best_fit.pack(pieces, 16).collect()
    assert len(got) == 400 and len(placed(got, 16)) == 150 and {r["n"] for r in got} == {"a", "b"}
    for bad in (0, 17, None):
        with pytest.raises(ValueError):
            best_fit.pack(spark.createDataFrame([(bad,)], "length int"), 16)


def test_an_empty_table(no_docs, byte_vocabulary):
    assert best_fit.pack(best_fit.document_pieces(no_docs, byte_vocabulary, 2)).count() == 0
