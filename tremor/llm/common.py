"""Helpers the corpus operators share: text access, folds and labelled samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table by its name."""
    return spark.read.parquet(table_path(data_dir, name))


def utf8_values(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def str_values(texts: pa.Array) -> list[str]:
    """Each text as a Python string; a null text is empty."""
    return [t or "" for t in texts.to_pylist()]


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to `fold` of `folds`, by the CRC-32 of its id as
    text.  A row without an id belongs to no fold."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, held_out: Column, max_rows: int, id_column: str = "doc_id"
) -> DataFrame:
    """At most `max_rows` documents with their label (columns `text`, `label`).

    The sample holds the rows whose ids have the smallest hashes, so it is
    spread over the whole table and the same on every run.  Only the sampled
    ids are broadcast, `max_rows` of them at most.  Rows that are held out,
    have no label, or have no id take no part; of several labels for one id
    the largest counts.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~held_out)
        .groupBy(F.col(id_column).alias("_sample_id"))
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_sample_id"), "_sample_id")
        .limit(max_rows)
    )
    texts = documents.select(F.col(id_column).alias("_doc"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_sample_id")).select(
        "text", F.col("_label").alias("label")
    )
