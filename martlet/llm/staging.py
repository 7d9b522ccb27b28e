"""Helpers shared by the corpus operators: tables written once to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martlet.sources.paths import fresh_folder

ROWS_AT_ONCE = 500


def arrow_parts(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator[pa.Array | pa.RecordBatch]:
    """As ``in_parts``, for Arrow data: a batch's texts never stand in memory as Python strings all at once."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)
    pa.default_memory_pool().release_unused()


def in_parts(batches: Iterator[pd.Series | pd.DataFrame]) -> Iterator[pd.Series | pd.DataFrame]:
    """The rows of all batches, a few hundred at a time, so that what is made of long texts stays small.

    Workers are used again for later tasks, so memory that Arrow no longer needs for a batch is given back at once.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[first : first + ROWS_AT_ONCE]
    pa.default_memory_pool().release_unused()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the rows read back.

    The written table survives lost executors, is computed once however often
    it is read, and tells the optimizer its true size, so a small one is
    broadcast and a large one is not.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
