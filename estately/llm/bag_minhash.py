"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its five-word shingles. BagMinHash gives each shingle a Poisson
process over time and weight: the weight axis is split into discrete levels (0,1], (1,2],
(2,4], (4,8], ..., each with a process whose rate is its width, and a point counts only if the
weight reaches its level. Every point falls on one signature position; a position keeps its
earliest point. Two documents then agree at a position with a probability equal to the sum of
the smaller weights over the sum of the larger ones.

Documents that share a band of positions become candidates, and candidates are compared by the
true overlap of their multisets. A band's documents are compared with two of them (the
smallest and largest by a hash that differs per band), not with each other, so work stays in
proportion to the documents however large a group of copies is.

Two similar documents can share a band with many others and both differ from the two chosen. So a band whose
documents are still in several groups is compared whole afterwards: all pairs of different groups, in blocks of
documents, so that no task holds a large band. This work grows with the square of the documents in such a band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.llm.components import connected_components
from estately.llm.storage import stored
from estately.llm.words import find_words, mix, shingles, slices, texts_of
from estately.session import checkpointed

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BAND_ROWS = 4
#: At a similarity of 0.8 all bands of a pair differ with a probability of (1 - 0.8^4)^24 = 3e-6.
BANDS = 24
#: Documents, and bytes of text, in one block of a band that is compared whole.
BLOCK_DOCS, BLOCK_BYTES = 512, 4 << 20


def weighted_shingles(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document with their number: (document, key, weight)."""
    order = np.sort((doc.astype(np.uint64) << np.uint64(44)) | (keys >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1]])) if len(order) else np.empty(0, int)
    weight = np.diff(np.append(first, len(order)))
    order = order[first]
    return (order >> np.uint64(44)).astype(np.int64), order & np.uint64((1 << 44) - 1), weight


def signatures(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """BagMinHash signatures (n_docs x size) of multisets given as (document, key, weight).

    Points are drawn in time order up to a bound at which nearly every position has one;
    documents left with an empty position are drawn again up to a later bound.
    """
    total = np.bincount(doc, weight, n_docs)
    found = np.full((n_docs, size), np.inf)
    todo, reach = total > 0, np.log(size) + 4
    while todo.any():
        part = todo[doc]
        found[todo] = np.inf
        until = size * reach / np.maximum(total, 1)
        _draw(doc[part], key[part], weight[part], until, found)
        todo &= np.isinf(found).any(axis=1)
        reach *= 2
    return found.view(np.uint64)


def _draw(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, until: np.ndarray, found: np.ndarray) -> None:
    """Put the earliest point of each position before ``until`` into ``found``."""
    size = found.shape[1]
    flat = found.reshape(-1)
    low, width = 0, 1
    while len(doc):
        state = mix(key + np.uint64((low + 1) * 0xA0761D6478BD642F % (1 << 64)))
        time, d, w, end = np.zeros(len(doc)), doc, weight, until[doc]
        while len(d):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
            live = time < end
            state, time, d, w, end = state[live], time[live], d[live], w[live], end[live]
            where = mix(state ^ np.uint64(0xE7037ED1A0B428DB))
            slot = d * size + ((where >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            if width == 1:
                np.minimum.at(flat, slot, time)
            else:
                reached = low + 1 + (where & np.uint64(width - 1)).astype(np.int64) <= w
                np.minimum.at(flat, slot[reached], time[reached])
        low, width = (1, 1) if low == 0 else (low * 2, low * 2)
        more = weight > low
        doc, key, weight = doc[more], key[more], weight[more]


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` positions."""
    parts = signature.reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for j in range(rows):
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + parts[:, :, j])
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            words = find_words(texts_of(batch.column("text")))
            hashes = words.hashes()
            weighted = weighted_shingles(*shingles(words, hashes, SHINGLE_WORDS))
            keys = band_keys(signatures(*weighted, words.n_docs, BANDS * BAND_ROWS)).astype(np.int64)
            some = words.counts > 0
            content = _content_keys(words.first, hashes)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(some.sum() + 1, dtype=np.int32) * BANDS),
                                             pa.array(keys[some].reshape(-1)))
            yield pa.record_batch([batch.column("doc_id").filter(pa.array(some)),
                                   pa.array(content[0][some]), pa.array(content[1][some]), lists],
                                  ["doc_id", "content", "content2", "bands"])


def _content_keys(first: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit keys of each text's sequence of words."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    out = []
    for salt in (0x8EBC6AF09C88C6E3, 0x589965CC75374CC3):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ mix(place + np.uint64(salt))), dtype=np.uint64)])
        out.append((total[first[1:]] - total[first[:-1]]).astype(np.int64))
    return out


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the texts in each row."""
    for whole in batches:
        for batch in slices(whole):
            sides = []
            for name in ("text", "other_text"):
                words = find_words(texts_of(batch.column(name)))
                doc, key, weight = weighted_shingles(*shingles(words, words.hashes(), SHINGLE_WORDS))
                sides.append((doc.astype(np.uint64) << np.uint64(44) | key, weight))
            (a, wa), (b, wb) = sides
            at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
            both = b[at] == a if len(b) else np.zeros(len(a), bool)
            common = np.bincount((a[both] >> np.uint64(44)).astype(np.int64),
                                 np.minimum(wa[both], wb[at[both]]), batch.num_rows)
            every = sum(np.bincount((k >> np.uint64(44)).astype(np.int64), w, batch.num_rows) for k, w in sides)
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(common / np.maximum(every - common, 1))],
                                  ["a", "b", "similarity"])


def _common(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """The overlap of every two of the multisets given as (document, key, weight)."""
    again = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    each = mix(np.repeat(key, weight) + mix(again.astype(np.uint64)))  # a key's second copy counts as another key
    _, column, n = np.unique(each, return_inverse=True, return_counts=True)
    doc, shared = np.repeat(doc, weight), n > 1
    doc, column = doc[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    common = np.zeros((n_docs, n_docs))
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((n_docs, 4096), np.float32)
        has[doc[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its group), ``n_links``.

    Groups are connected by pairs of texts with a weighted Jaccard similarity of at least
    ``min_similarity`` over five-word shingles. ``n_links`` counts the verified links to
    other texts of the document's own text. Texts with the same words form one group; a text with fewer than
    five words has one shingle of all its words; null, empty and blank texts are alone in
    their group. Other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketches = checkpointed(texts.mapInArrow(
        _sketch, f"doc_id {id_type}, content long, content2 long, bands array<long>"))
    same = ["content", "content2"]
    first = checkpointed(sketches.groupBy(*same).agg(F.min("doc_id").alias("text_id")))
    members = checkpointed(sketches.select("doc_id", *same).join(first, same).select("doc_id", "text_id"))
    banded = (sketches.join(members.where("doc_id = text_id").select("doc_id"), "doc_id")
              .select("doc_id", F.explode("bands").alias("band")))
    links = checkpointed(_verified(texts, checkpointed(_candidates(banded)), min_similarity))
    links, groups = _joined_further(texts, banded, links, min_similarity)
    degree = links.select(F.explode(F.array("a", "b")).alias("text_id")).groupBy("text_id").agg(F.count("*").alias("n"))
    linked = checkpointed(groups.withColumnRenamed("node", "text_id").join(degree, "text_id"))
    classes = (members.join(linked, "text_id", "left")
               .select("doc_id", F.coalesce("component", "text_id").alias("class_id"), "n"))
    return (texts.select("doc_id").join(classes, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_links")))


def _candidates(banded: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of each band's documents with two of them."""
    by_hash = F.struct(F.xxhash64("band", "doc_id"), "doc_id")
    # Checkpointed, so that the join below shuffles both sides and can split a common band.
    ends = checkpointed(banded.groupBy("band")
                        .agg(F.min(by_hash)["doc_id"].alias("low"), F.max(by_hash)["doc_id"].alias("high"))
                        .where("low != high"))
    return (banded.join(ends, "band").select("doc_id", F.explode(F.array("low", "high")).alias("other"))
            .where("doc_id != other").select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
            .distinct())


def _grouped(docs: DataFrame, groups: DataFrame, key: str, name: str) -> DataFrame:
    """``docs`` with the group of the document in ``key``; one without links is a group of its own."""
    return (docs.join(groups.select(F.col("node").alias(key), F.col("component").alias(name)), key, "left")
            .withColumn(name, F.coalesce(name, key)))


def _joined_further(texts: DataFrame, banded: DataFrame, links: DataFrame, min_similarity: float) -> tuple[DataFrame, DataFrame]:
    """All links and groups, after comparing all documents that share a band but no group yet."""
    groups = connected_components(links)
    placed = stored(_grouped(banded, groups, "doc_id", "grp"))
    # In a band of up to three documents, all pairs have been compared.
    apart = stored(placed.groupBy("band").agg(F.count("*").alias("n"), (F.min("grp") != F.max("grp")).alias("mixed"))
                   .where("mixed and n > 3").select("band"))
    if apart.isEmpty():
        return links, groups
    placed = stored(placed.join(apart, "band"))
    open_texts = stored(texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"))
    sizes = open_texts.select("doc_id", F.octet_length("text").alias("size"))
    blocks = stored(placed.join(sizes, "doc_id").groupBy("band").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks")))
    # Each block meets every block of its band, itself included.
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    met = (placed.join(blocks, "band").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("doc_id", "grp", "band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    def compare(table: pa.Table) -> pa.Table:
        ids, group = table.column("doc_id"), table.column("grp").to_numpy()
        words = find_words(texts_of(table.column("text").combine_chunks()))
        weighted = weighted_shingles(*shingles(words, words.hashes(), SHINGLE_WORDS))
        common, size = _common(*weighted, len(ids)), np.bincount(weighted[0], weighted[2], len(ids))
        similar = common / np.maximum(size[:, None] + size - common, 1) >= min_similarity
        a, b = np.nonzero(np.triu(similar & (group[:, None] != group)))
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = (met.join(open_texts, "doc_id").groupBy("band", "one", "two").applyInArrow(compare, f"a {id_type}, b {id_type}")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = checkpointed(found)
    return links.select("a", "b").union(found), _merged(groups, found)


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` connect; only the groups' own links are followed."""
    ends = _grouped(_grouped(links, groups, "a", "one"), groups, "b", "other")
    joined = connected_components(ends.select(F.col("one").alias("a"), F.col("other").alias("b")))
    alone = joined.join(groups, "node", "left_anti").select("node", F.col("node").alias("component"))
    return checkpointed(_grouped(groups.union(alone), joined, "component", "grp")
                        .select("node", F.col("grp").alias("component")))


def _verified(texts: DataFrame, pairs: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b")
    both = with_b.join(texts.withColumnRenamed("doc_id", "a"), "a")
    return (both.select("a", "b", "text", "other_text")
            .mapInArrow(_overlaps, f"a {id_type}, b {id_type}, similarity double")
            .where(F.col("similarity") >= min_similarity))
