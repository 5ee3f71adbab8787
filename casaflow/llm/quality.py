"""Quality scores: histogram gradient-boosted trees over statistics of the whole text.

The statistics describe length, vocabulary, repetition, characters and lines. Trees
are flattened into arrays, so a task scores a batch of documents with a few NumPy
steps per tree. A score is the estimated probability that a document is good.

Defined results for odd input: null and empty texts are scored as texts without
words; documents without a label are scored like all others; without labelled rows
every score is 0.5. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.boosting import fit_trees
from casaflow.llm.labels import feature_rows, held_out, training_sample
from casaflow.llm.text import read_table

MAX_ROWS = 12_000
CLASSES = [x.encode() for x in (string.ascii_uppercase, string.digits, ".,;:!?'\"()-", "#$%&*+/<=>@[\\]^_`{|}~", " \t")]


def statistics(text: str | None) -> list[float]:
    """The features of one text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n, size = max(1, len(words)), max(1, len(raw))
    common = counts.most_common(1)[0][1] if counts else 0
    lengths = np.fromiter(map(len, counts), float, len(counts))
    uses = np.fromiter(counts.values(), float, len(counts))
    mean = float(lengths @ uses) / n
    return [
        np.log1p(len(words)), mean, float(((lengths - mean) ** 2) @ uses) / n,
        len(counts) / n, common / n, sum(map(eq, words, words[1:])) / n,
        float(uses[lengths <= 3].sum()) / n, float(uses[lengths == 1].sum()) / n,
        -float(uses @ np.log(uses / n)) / n if len(uses) else 0.0,
        *((len(raw) - len(raw.translate(None, chars))) / size for chars in CLASSES),
        len(lines) / n, len(set(lines)) / len(lines), len(text) / size,
    ]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(text) for text in texts], dtype=float).reshape(len(texts), -1)


def quality_scorer(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS):
    """A function from a text column to scores from 0 to 1, learned from at most ``max_rows`` labelled documents."""
    sample = training_sample(docs, labels, "quality", max_rows)
    features = F.pandas_udf(lambda texts: pd.Series(list(_table(texts))), "array<double>")
    trees = fit_trees(*feature_rows(sample, features("text")))
    return F.pandas_udf(lambda texts: pd.Series(trees.probability(_table(texts))), "double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from training, its quality score and the verdict at 0.3."""
    docs = read_table(spark, folder, "documents")
    score = quality_scorer(docs, read_table(spark, folder, "labels"))(F.col("text"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
