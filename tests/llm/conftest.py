import os

import pytest

#: Made-up rows for the tests: texts of every odd kind, beside columns whose names operators use themselves.
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7919 + i * i * 31 + i * seed) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    long = prose(3, 3000)
    texts = [None, "", " \n\t ", "one", "One, two. THREE!", prose(1, 120), prose(1, 120), prose(1, 119) + " other",
             prose(2, 200), "a b c " * 60, long, prose(4, 70) + "\n" + prose(2, 200)[:600], "#$% x | <y> " * 20,
             "same line\nsame line\n" * 30, "été là ß 語 \x1c z", "x" * 5000, prose(5, 90), prose(6, 90)]
    return [(i * 3, text, ["en", None, "fr"][i % 3], ["s1", "s2", None][i % 3 if i else 2], 7) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, word string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
