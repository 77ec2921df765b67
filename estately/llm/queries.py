"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder and returns the operator's result for the whole table.
Vocabularies are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm import (bag_minhash, best_fit, class_model, language, licenses, mixing, packing, phrases,
                          quality, repeats, token_files, top_k)

PACKED_END_ID, STORED_END_ID = 1, 2


def _vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts found in all documents."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of learning."""
    docs = _documents(spark, data_dir)
    prototypes = language.language_prototypes(docs.where(language.fold_of("doc_id", 4) != 2))
    held_out = (language.fold_of("doc_id", 4) == 2).alias("held_out")
    return language.predict_language(docs, prototypes).select("doc_id", held_out, "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others."""
    vectors = top_k.scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=1024)
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document; a fifth of the documents is held out of learning."""
    docs, held_out = _documents(spark, data_dir), language.fold_of("doc_id", 5) == 1
    model, counts = class_model.learn(docs.where(~held_out))
    return (class_model.score(docs, model, counts)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the adaptive quality rules keep it."""
    return quality.quality_verdicts(_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return bag_minhash.near_duplicates(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of fifty words or more that several documents share."""
    return repeats.repeated_passages(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weights 1, 2, 3 takes."""
    return mixing.mixed_sizes(_documents(spark, data_dir), weights=(1, 2, 3))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return (packing.pack_documents(_documents(spark, data_dir), _vocabulary(), PACKED_END_ID)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as read back from token files written for the corpus."""
    path = token_files.write_token_files(_documents(spark, data_dir), _vocabulary(), STORED_END_ID)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def fitted_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in as few training sequences of 1024 tokens as possible."""
    pieces = best_fit.document_pieces(_documents(spark, data_dir), _vocabulary("byte_bpe_50k.json"), STORED_END_ID)
    return best_fit.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return phrases.collocations(_documents(spark, data_dir))
