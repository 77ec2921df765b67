"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from estately.llm import phrases


def expected(rows: list[tuple], min_count: int, best: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, frequent = sum(c for p, c in f.items() if len(p) == 1), {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        inner = {(p[i:j], c) for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize(("trie_phrases", "best"), [(1 << 20, 2000), (3, 7)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, trie_phrases, best):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    rng = random.Random(4)
    words = ["New", "new", "york", "city", "a", "A", "é", "語", "of", "the", "b\xa0c", "x\x1cy"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ", ", "\n", "."]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "en", "fr", None, "und"])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("only", "de")] + [("new york city of a", "en")] * 30 + [("a a a a a a a", "fr")] * 5
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "text string, lang string, word string").repartition(3)
    got = phrases.collocations(docs, min_count=8, best=best)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 8, best)


def test_a_trie_finds_its_phrases_and_no_others():
    rng = np.random.default_rng(2)
    known = np.unique(rng.integers(1, 60, (400, 3)).astype(np.uint64), axis=0)
    trie = phrases.Trie(known, np.arange(len(known)) + 5)
    text = rng.integers(0, 70, 20_000).astype(np.uint64)
    ids = {tuple(p): i + 5 for i, p in enumerate(known.tolist())}
    assert trie.find(text, 3).tolist() == [ids.get(tuple(text[i:i + 3].tolist()), -1) for i in range(len(text) - 2)]


def test_an_empty_table(no_docs):
    assert phrases.collocations(no_docs).count() == 0
