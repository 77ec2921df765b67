"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before kept. ``run``
applies them to the documents of a data folder and writes each stage's result to the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estately.llm import bag_minhash, mixing, packing, quality, repeats
from estately.session import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules."""
    return quality.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    firsts = bag_minhash.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has already."""
    return _counted(repeats.without_copied_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as a mix of their sources by weights 1, 2, 3 takes them."""
    return _counted(mixing.mixed_documents(docs, weights=(1, 2, 3)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents with their token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, vocabulary, end_id=1)


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.selectExpr(*(f"cast(length(text) as {kind}) as n_chars" if name == "n_chars" else f"`{name}`"
                             for name, kind in docs.dtypes))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the result is the last stage's."""
    docs, root = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
