"""Mixing, packing, token files and vector search: exact round trips and brute force."""

from collections import defaultdict

import numpy as np
import pytest

from estately.llm import mixing, packing, token_files, top_k


@pytest.fixture(scope="module")
def encoded(rows, vocabulary):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(vocabulary).encode
    return {r[0]: encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_token_files_return_every_id(spark, docs, vocabulary, encoded):
    path = token_files.write_token_files(docs, vocabulary, end_id=2)
    before = 0
    found = sorted(token_files.read_token_files(spark, path).collect())
    assert [r.doc_id for r in found] == sorted(encoded)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == encoded[r.doc_id] + [2]
        assert (r.start, r.n_tokens) == (before, len(encoded[r.doc_id]) + 1)
        before += r.n_tokens


def test_token_file_with_short_blocks():
    texts = [np.arange(n, dtype="<u4") * 70001 for n in (0, 1, 9, 30)]
    content = token_files.pack_file([5, 6, 7, -8], [t.tobytes() for t in texts], block_ids=8)
    doc_ids, lengths, ids = token_files.unpack_file(content)
    assert (doc_ids.tolist(), lengths.tolist()) == ([5, 6, 7, -8], [0, 1, 9, 30])
    assert ids.tolist() == np.concatenate(texts).tolist()


def test_packed_sequences_hold_every_id_once_without_padding(docs, vocabulary, encoded):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, vocabulary, end_id=1, length=256).collect():
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(encoded[r.doc_id]) + 1
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: sum((ids for _, ids in sorted(v)), []) for k, v in documents.items()} == {k: v + [1] for k, v in encoded.items()}
    for pieces in sequences.values():
        used = 0
        for offset, length in sorted(pieces):
            assert offset == used
            used += length
        assert used <= 256 and used & (used - 1) == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = packing.hilbert_index(points, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_permutations_are_complete_and_differ():
    n = np.full(1000, 1000)
    one, other = (mixing.permuted(np.arange(1000), n, np.full(1000, seed)) for seed in (1, 2))
    assert sorted(one) == sorted(other) == list(range(1000)) and (one != other).any()


def test_mix_comes_near_its_targets_and_repeats_nothing_too_often(spark):
    from tests.llm.conftest import prose
    # Sources of very different sizes: "a" would need more than three passes to reach its share.
    rows = [(i, prose(i, 150 + i), source) for source, ids in (("a", range(3)), ("b", range(10, 90)), (None, range(100, 190))) for i in ids]
    docs = spark.createDataFrame([*rows, (500, None, "b"), (501, "", "empty")], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in mixing.mixed_sizes(docs).collect()}
    assert found == {r.doc_id: r for r in mixing.mixed_sizes(docs).collect()}
    assert len(found) == len(rows) + 2 and found[500].taken == found[501].taken == 0
    total = sum(r.size for r in found.values())
    targets = {r.source_size: r.target for r in found.values() if r.source_size}
    assert sum(targets.values()) == pytest.approx(total)
    for size, target in targets.items():
        taken = sum(r.taken for r in found.values() if r.source_size == size)
        assert target <= 3 * size and taken == pytest.approx(target, rel=0.03)
    assert all(r.taken <= 3 * r.size for r in found.values())
    texts = {r.doc_id: r.text for r in mixing.mixed_documents(docs).collect()}
    assert {k: len(v.split()) for k, v in texts.items()} == {k: r.taken for k, r in found.items() if r.taken}


def test_no_block_is_taken_too_often_over_many_shards(spark):
    from tests.llm.conftest import prose
    # "a" is at its limit, and the draws of many small shards can give it more slots than it has.
    rows = [(i, prose(i, 256), "a" if i < 3 else "b") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        parts = mixing.taken_parts(docs, (1, 1), shard_slots=8, seed=seed)[2].collect()
        assert max(r.passes for r in parts if r.doc_id < 3) <= 3


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 24))
    vectors[100:200] = vectors[100]  # a hundred equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 24)]
    table = top_k.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = []
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:10]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, top_k.top_k(table, table.where("vec_id % 50 = 0")).collect())) == want


def test_top_k_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_k.top_k(table, table).collect())) == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert top_k.top_k(table.limit(0), table.limit(0)).count() == 0


def test_output_operators_accept_empty_tables(spark, no_docs, vocabulary):
    assert packing.pack_documents(no_docs, vocabulary, end_id=1).count() == 0
    assert mixing.mixed_sizes(no_docs).count() == 0 and mixing.mixed_documents(no_docs).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(no_docs, vocabulary, end_id=2)).count() == 0
