"""Operators on documents against plain-Python versions of what they compute."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from estately.llm import bag_minhash, class_model, language, licenses, quality, repeats
from estately.llm.components import connected_components
from estately.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split(text):
    return WORD.findall(text or "")


def measures(text):
    words = split(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    number = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if number[window] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_a_plain_count(docs, rows):
    found = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        want = measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_quality_rules_drop_outliers_of_a_source_and_keep_the_rest(spark):
    from tests.llm.conftest import prose
    rows = [(i, prose(i, 100 + i), "en", "s") for i in range(40)] + [(99, prose(50, 60).replace(" ", "$$$ "), "en", "s")]
    kept = quality.kept_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == set(range(40))


def shingle_overlap(one, other):
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))) for w in (split(one), split(other)))
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_near_duplicates_equal_components_of_all_similar_pairs(docs, rows):
    group = {r[0]: r[0] for r in rows}
    for i, a, *_ in rows:
        for j, b, *_ in rows:
            if i < j and split(a) and shingle_overlap(a, b) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: r.class_id for r in bag_minhash.near_duplicates(docs).collect()}
    assert found == group
    assert len(set(group.values())) < len(rows)


def test_near_duplicates_among_many_edits_of_one_text(spark):
    """Most pairs of edits differ too much, so few of those that share a band are links."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        words = [f"w{k}" for k in range(100)]
        for place in rng.choice(14, 3, replace=False):
            words[7 * place] = f"edit{rng.integers(0, 3)}"
        rows.append((i, " ".join(words)))
    group = list(range(len(rows)))
    for i, a in rows:
        for j, b in rows[:i]:
            if group[i] != group[j] and shingle_overlap(a, b) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = bag_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))
    assert 10 < len(set(group)) < 230


def test_near_duplicates_among_many_texts_that_nearly_reach_the_limit(spark):
    """All pairs have a similarity of 0.796, but those that share an edited word have 0.89."""
    rows = []
    for i in range(2000):
        words = [f"w{k}" for k in range(92)]
        words[30], words[60] = f"pair{i // 2}", f"own{i}"
        rows.append((i, " ".join(words)))
    assert shingle_overlap(rows[0][1], rows[2][1]) < 0.8 < shingle_overlap(rows[0][1], rows[1][1])
    found = bag_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i - i % 2, 1) for i in range(2000)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 150, 500)
    other = np.concatenate([one[:400], rng.integers(0, 150, 100)])
    keys = np.concatenate([one, other]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weighted = bag_minhash.weighted_shingles(keys, np.repeat([0, 1], 500))
    signature = bag_minhash.signatures(*weighted, 2, 8192)
    a, b = Counter(one.tolist()), Counter(other.tolist())
    assert abs((signature[0] == signature[1]).mean() - sum((a & b).values()) / sum((a | b).values())) < 0.03


def test_connected_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_repeated_passages_equal_a_search_over_all_windows(docs, rows):
    places = defaultdict(list)
    for doc_id, text, *_ in rows:
        words = split(text)
        for i in range(len(words) - 49):
            places[tuple(words[i:i + 50])].append((doc_id, i))
    every, copies = defaultdict(set), defaultdict(set)
    for where in places.values():
        if len({doc_id for doc_id, _ in where}) > 1:
            for doc_id, i in where:
                every[doc_id].update(range(i, i + 50))
                if (doc_id, i) != min(where):
                    copies[doc_id].update(range(i, i + 50))
    found, copied = defaultdict(set), defaultdict(set)
    for r in repeats.repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.start_word, r.start_word + r.n_words))
        for part in r.copied:
            copied[r.doc_id].update(range(part.start_word, part.start_word + part.n_words))
    assert found == every and {k: v for k, v in copied.items() if v} == copies and copies
    left = {r.doc_id: r.text for r in repeats.without_copied_passages(docs).collect()}
    for doc_id, text, *_ in rows:
        rest = [word for i, word in enumerate(split(text)) if i not in copies.get(doc_id, ())]
        if rest or doc_id not in copies:
            assert split(left[doc_id]) == rest
        else:
            assert doc_id not in left


def test_language_of_held_out_texts(spark):
    # Made-up sentences from a few frequent words of each language.
    bags = {"en": "the and with from this that have not were which", "de": "der und nicht mit eine auch sich werden durch",
            "fr": "les des une dans pour avec est cette nous vous"}
    rows = [(i, " ".join(bag.split()[(i * k) % 9] for k in range(1, 30)), lang)
            for lang, bag in bags.items() for i in range(1, 12)]
    prototypes = language.language_prototypes(spark.createDataFrame([r for r in rows if r[0] < 8], "i long, text string, lang string"))
    asked = [(n, text) for n, (_, text, _) in enumerate(rows)] + [(900, None), (901, "12 !?"), (902, "")]
    found = {r.doc_id: r for r in language.predict_language(spark.createDataFrame(asked, "doc_id long, text string"), prototypes).collect()}
    assert all(found[n].lang_pred == lang and 0 < found[n].score <= 1 for n, (_, _, lang) in enumerate(rows))
    assert all((found[n].lang_pred, found[n].score) == ("und", 0) for n in (900, 901, 902))


def test_text_scores_equal_plain_counts_and_probabilities_sum_to_one(docs, rows):
    model, counts = class_model.learn(docs.where("doc_id % 2 = 0"))
    tokens = {r[0]: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(r[1])] + [None] for r in rows}
    number = Counter(t for doc_id, own in tokens.items() if doc_id % 2 == 0 for t in own)
    total = sum(number.values())
    assert (model.n_tokens, model.n_words) == (total, len(number))
    for r in class_model.score(docs, model, counts).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((number[t] + 0.5) / (total + 0.5 * (len(number) + 1))) for t in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in number for t in own))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert np.allclose((10 ** model.transition).sum(axis=1), 1)


def word_class(model, word):
    """The class of a word (None: a text's end)."""
    hashes, endings, _ = class_model._tokens(find_words(pa.array([word or ""])))
    place = np.flatnonzero(model.frequent == hashes[0])
    return model.word_class[place[0]] if len(place) else model.ending_class[endings[0] + 1]


def test_class_scores_equal_a_plain_sum_over_tokens(docs, rows):
    model, counts = class_model.learn(docs.where("doc_id % 2 = 0"))
    tokens = {r[0]: [None] + [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(r[1])] + [None] for r in rows}
    learned = [own for doc_id, own in tokens.items() if doc_id % 2 == 0]
    of = {t: word_class(model, t) for own in tokens.values() for t in own}
    number = Counter(t for own in learned for t in own[1:])
    pairs = Counter((of[a], of[b]) for own in learned for a, b in zip(own, own[1:]))
    before, size = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        size[b] += n
    words = Counter(of[t] for t in number)
    for r in class_model.score(docs, model, counts).collect():
        want = 0
        for a, b in zip(tokens[r.doc_id], tokens[r.doc_id][1:]):
            alone = (size[of[b]] + 1) / (sum(size.values()) + class_model.CLASSES)
            want += math.log10((pairs[of[a], of[b]] + 20 * alone) / (before[of[a]] + 20))
            want += math.log10((number[b] + 0.5) / (size[of[b]] + 0.5 * (words[of[b]] + 1)))
        assert r.score == pytest.approx(want)


def test_words_beyond_the_most_frequent_ones_get_classes_of_their_own(spark):
    # Made-up words of two kinds that take turns; endings don't tell the kinds apart.
    rng = np.random.default_rng(8)
    texts = [(" ".join(f"{kind}{i:03d}" for pair in rng.integers(0, 500, (200, 2)) for kind, i in zip("pq", pair)),) for _ in range(60)]
    model, _ = class_model.learn(spark.createDataFrame(texts, "text string"))
    classes = [{word_class(model, f"{kind}{i:03d}") for i in range(500)} for kind in "pq"]
    assert not classes[0] & classes[1]


def likelihood(pairs, classes, n_classes):
    member = np.eye(n_classes)[classes]
    joint = member.T @ pairs @ member
    whole, columns, rows = ((x * np.log(np.maximum(x, 1))).sum() for x in (joint, joint.sum(axis=0), joint.sum(axis=1)))
    return whole - columns - rows


def test_no_single_move_improves_the_classes():
    pairs = np.random.default_rng(4).integers(0, 30, (12, 12)) ** 2
    classes = class_model.exchange_classes(pairs, n_classes=3, sweeps=50)
    best = likelihood(pairs, classes, 3)
    for unit in range(12):
        for other in range(3):
            moved = classes.copy()
            moved[unit] = other
            assert likelihood(pairs, moved, 3) <= best + 1e-3


def test_license_texts_are_found_within_documents(spark):
    mit = licenses.TEMPLATES["MIT"][-1]
    rows = [(1, "some words before " * 20 + mit.replace("Software", "Program", 2) + " and after" * 20), (2, None), (3, ""),
            (4, "a licence is a nice thing to have under the sun"), (5, "x\nLicensed under the Apache License, Version 2.0.\ny")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(1, "MIT", 60), (5, "Apache-2.0", 1)}


def test_each_license_is_called_by_its_own_name(spark):
    texts = [(name, text) for name, known in licenses.TEMPLATES.items() for text in known]
    texts += [("GPL-2.0", "Licensed under the GNU General Public License, version 2"), (None, "Released under the MIT brand of shoes"),
              (None, "the licence of a work is licensed under another")]
    rows = [(i, f"{'some words before it ' * 9}\n{text}\n{'and others behind ' * 9}") for i, (_, text) in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(texts) if name]


def test_shortened_and_extended_licenses_are_found_within_longer_texts(spark):
    notice = re.findall(r"\w+", licenses.TEMPLATES["GPL-3.0"][-1])
    short, long = notice[:len(notice) * 72 // 100], notice[:40] + ["inserted"] * 30 + notice[40:]
    rows = [(i, " ".join(["before"] * 200 + text + ["after"] * 200)) for i, text in enumerate((short, long))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word, r.n_words) for r in found} == {(0, "GPL-3.0", 200, len(short)), (1, "GPL-3.0", 200, len(long))}


def test_best_passage_equals_a_search_over_all_passages():
    rng = np.random.default_rng(6)
    for _ in range(60):
        template, text = (rng.integers(0, 6, n).astype(np.uint64) for n in (9, 40))
        every = [2 * sum((Counter(text[a:b].tolist()) & Counter(template.tolist())).values()) / (b - a + 9)
                 for a in range(40) for b in range(a + 1, 41)]
        dice, at, n = licenses._best_passage(text, template, 0.6)
        assert dice == pytest.approx(max(every)) if max(every) >= 0.6 else dice < 0.6


def test_operators_accept_empty_tables(no_docs):
    assert quality.quality_verdicts(no_docs).count() == 0
    assert bag_minhash.near_duplicates(no_docs).count() == 0
    assert repeats.without_copied_passages(no_docs).count() == 0
    assert licenses.scan_licenses(no_docs).count() == 0
    assert language.predict_language(no_docs, language.language_prototypes(no_docs)).count() == 0
    model, counts = class_model.learn(no_docs)
    assert class_model.score(no_docs, model, counts).count() == 0


def test_fold_is_the_crc_of_the_id_as_text(docs):
    assert all(r.f == zlib.crc32(str(r.doc_id).encode()) % 5 for r in docs.select("doc_id", language.fold_of("doc_id", 5).alias("f")).collect())
