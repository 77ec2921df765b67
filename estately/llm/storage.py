"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estately.session import new_run_dir


def stored(table: DataFrame) -> DataFrame:
    """``table`` written as columns, which take a third of a checkpoint's room and have a known size.

    Spark then broadcasts the table in joins where it is small enough, and shuffles it otherwise.
    """
    path = new_run_dir(table.sparkSession, "corpus_tables")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
