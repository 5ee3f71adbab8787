"""The labelled rows that classifiers learn from, and those held out to judge them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.llm.text import cut_lineage


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id; a document without an id is not among them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents that are not held out.

    The sample follows a hash of the id, so it is the same on every run. Its ids are broadcast:
    16 bytes for each of ``max_rows`` rows."""
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def feature_rows(sample: DataFrame, features: Column) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of a bounded sample, on the driver."""
    rows = sample.select(features.alias("x"), "label").toPandas()
    return np.stack(rows["x"]) if len(rows) else np.zeros((0, 0)), rows["label"].to_numpy(float)
