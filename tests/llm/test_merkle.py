"""The digest tree against a plain recomputation from lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from estately.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def paths(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest over a list, and what lies before and after each one's path, level by level."""
    beside, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for i, p in enumerate(at):
            first = p // 16 * 16
            beside[i].append(("".join(level[first:p]), "".join(level[p + 1:first + 16])))
            at[i] = p // 16
        level = [digest("".join(level[b:b + 16])) for b in range(0, len(level), 16)]
    return level[0], beside


def expected(rows: list[tuple], copy) -> list[tuple]:
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    below = {s: paths([leaf(r) for r in by_source[s]]) for s in order}
    root, above = paths([below[s][0] for s in order])
    out = []
    for s, top in zip(order, above, strict=True):
        for row, own in zip(by_source[s], below[s][1], strict=True):
            folded = leaf(copy(row))
            for before, after in own + top:
                folded = digest(before + folded + after)
            out.append((row[0], leaf(row), below[s][0], root, digest("".join(a + b for a, b in own + top)), folded,
                        folded == root))
    return sorted(out, key=str)


def checked(docs, found=None) -> list[tuple]:
    return sorted((tuple(r) for r in merkle.proofs(merkle.seal(docs, found)).collect()), key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, members string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "": 1, "é": 16, "z": 300}, {f"s{i}": i % 3 + 1 for i in range(40)}])
def test_proofs_equal_a_plain_recomputation(spark, sizes):
    texts = [None, "", "Some Text", "é ß", "B" * 3000]
    rows = [(i * 7 % 1000, source, [None, "en"][i % 2], i, texts[i % 5]) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    found = {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}

    def copy(row):
        return (*row[:4], row[4].lower() if row[4] is not None and row[0] % 3 == 0 else row[4])
    assert checked(docs, found) == expected(rows, copy)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (None, "a", None, None, None)]
    got = checked(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA))
    assert got == expected(rows, lambda row: row) and all(r[-1] for r in got)


def test_an_empty_table_has_no_root(spark):
    tree = merkle.seal(spark.createDataFrame([], SCHEMA))
    assert tree.root is None and merkle.proofs(tree).count() == 0
