"""Quality rules whose limits follow the corpus instead of being fixed.

Each document gets a few measures of its text. For every language and source, a mergeable quantile
sketch of each measure (built per task and merged, a few kilobytes however many rows there are) gives
the quartiles; merging the sketches of a language's sources gives those of the language. A document
goes if a measure lies far outside the quartiles of either, so a source that is mostly junk doesn't pass
for normal. All of it runs in built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estately.session import checkpointed

MIN_WORDS = 50
_SPACE = " \t\n\x0b\f\r"

#: Each measure's slack: how far beyond the quartiles a value may lie at least, for groups
#: whose documents are all alike.
SLACK = {"word_length": 2.0, "symbols": 0.1, "repeated": 0.3, "copied_lines": 0.3}
#: Values further than this many interquartile ranges from the quartiles are outliers.
REACH = 3.0


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole text (a null text has no words, lines or symbols).

    n_words; word_chars (characters in words); n_symbols (``#*$%&|<>``); n_dup_lines (lines with a word
    that equal an earlier line); n_repeat_words (words in three-word windows that occur more than once).
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    docs = docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>"))
                           .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "_lines": lines,
        "_windows": F.sort_array(F.transform("_words", lambda word, i: F.struct(
            F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("key"), i.alias("at")))),
    })
    # In sorted order, a window that occurs more than once has an equal neighbour.
    last = F.col("n_words") - 2

    def equal(window: Column, other: Column) -> Column:
        near = F.get("_windows", other)
        return F.coalesce((near["key"] == window["key"]) & (near["at"] < last), F.lit(False))

    repeated = F.filter("_windows", lambda w, i: (w["at"] < last) & (equal(w, i - 1) | equal(w, i + 1)))
    docs = docs.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_repeated": F.transform(repeated, lambda w: w["at"]),
    })
    covered = F.flatten(F.transform("_repeated", lambda at: F.array(at, at + 1, at + 2)))
    return (docs.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
            .drop("_words", "_lines", "_windows", "_repeated"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and the verdict ``kept``.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``
    (fewer than fifty words, or more than half of them in repeated windows) and ``kept``. ``docs``
    needs ``doc_id``, ``text``, ``lang`` and ``source``; null languages and sources are groups of their own.
    Documents that fail the base rules take no part in the sketches.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    group = F.struct("lang", "source").alias("grp")
    measured = text_measures(docs.select("doc_id", "text", group)).drop("text").withColumn("base_failed", failed)
    words = F.greatest(F.lit(1), F.col("n_words"))
    values = {"word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
              "repeated": F.col("n_repeat_words") / words, "copied_lines": F.col("n_dup_lines") / words * 10}
    measured = checkpointed(measured.withColumns(values))
    by_source = checkpointed(measured.where("not base_failed").groupBy("grp")
                             .agg(*(F.kll_sketch_agg_double(name).alias(name) for name in values)))
    by_lang = (by_source.groupBy(F.struct("grp.lang").alias("lang"))
               .agg(*(F.kll_merge_agg_double(name).alias(name) for name in values)))
    joined = (measured.join(by_source.select("grp", _usual_ranges(values).alias("in_source")), "grp", "left")
              .join(by_lang.select("lang", _usual_ranges(values).alias("in_lang")),
                    F.struct("grp.lang") == F.col("lang"), "left"))
    usual = F.lit(True)
    for name in values:
        for ranges in ("in_source", "in_lang"):
            usual = usual & F.col(name).between(F.col(f"{ranges}.{name}.low"), F.col(f"{ranges}.{name}.high"))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))


def _usual_ranges(names: Iterable[str]) -> Column:
    """For each measure's sketch, the range of values that are not outliers."""
    ranges = []
    for name in names:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(F.lit(SLACK[name]), REACH * (high - low))
        ranges.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name))
    return F.struct(*ranges)


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    return docs.join(quality_verdicts(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
