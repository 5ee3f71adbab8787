"""Toxicity scores: gradient-boosted trees over a few dense features of the whole text, calibrated.

The lexicon is learned from labelled documents: words and word beginnings (so that
inflected forms count) that are far commoner in toxic ones. The features are the
lexicon's density and strength, hits near a second-person pronoun, capitals,
punctuation and signs of obfuscation such as digits inside words. A third of the
training sample is kept from the trees and calibrates their scores.

Defined results for odd input: null and empty texts get the score of a text without
any hit; documents without a label are scored like all others; without labelled rows
every score is 0.5 at most. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.boosting import fit_isotonic, fit_trees
from casaflow.llm.labels import feature_rows, held_out, training_sample
from casaflow.llm.text import read_table

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine tu te toi ton ta vous votre tú ti usted".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+[\d@$!]+[^\W\d_][\w@$!]*")
CAPITALS = string.ascii_uppercase.encode()
PUNCTUATION = string.punctuation.encode()
MAX_ROWS = 12_000
#: Distinct words whose lexicon weight a task remembers.
REMEMBERED = 100_000


def learn_lexicon(sample: DataFrame, size: int = 400, min_share: float = 0.005) -> dict[str, float]:
    """At most ``size`` words and word beginnings, with the log of how much commoner toxic texts use them."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0))

    def beginnings(length: int) -> Column:
        return F.transform(words, lambda word: F.concat(F.substring(word, 1, length), F.lit("*")))

    terms = F.array_distinct(F.concat(words, beginnings(4), beginnings(5)))
    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    counts = sample.select("label", F.explode(terms).alias("term")).groupBy("term").agg(
        F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")
    )
    ratio = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    # One standard error less, so that a few chance occurrences don't make a term toxic.
    weight = ratio - F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    top = (
        counts.where(F.col("bad") >= max(3, min_share * toxic)).withColumn("weight", weight)
        .where("weight > 2").orderBy(F.desc(F.col("bad") * F.col("weight")), "term").limit(size)
    )
    return {r["term"]: r["weight"] for r in top.collect()}


class Features:
    """Turns texts into rows of features."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        get = self.lexicon.get
        return max(get(word, 0.0), get(word[:4] + "*", 0.0), get(word[:5] + "*", 0.0))

    def row(self, text: str | None) -> list[float]:
        text = text or ""
        low = text.lower()
        words = WORDS.findall(low)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = self.weight(word)
        weights = list(map(known.__getitem__, words))
        raw = text.encode("utf-8", "replace")
        hits = list(compress(range(len(words)), weights))
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in hits)
        disguised = DISGUISED.findall(low)
        unmasked = sum(self.weight(word.translate(DISGUISES)) > 0 for word in disguised)
        n, size = max(1, len(words)), max(1, len(raw))
        return [
            len(hits), len(hits) / n, sum(weights) / n, max(weights, default=0.0), len({words[i] for i in hits}), near,
            near / n, (len(raw) - len(raw.translate(None, CAPITALS))) / size, (text.count("!") + text.count("?")) / n,
            (len(raw) - len(raw.translate(None, PUNCTUATION))) / size, len(disguised) / n, unmasked, np.log1p(len(words)),
        ]

    def table(self, texts: pd.Series) -> np.ndarray:
        return np.array([self.row(text) for text in texts], dtype=float).reshape(len(texts), -1)


def toxicity_scorer(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS):
    """A function from a text column to scores from 0 to 1, learned from at most ``max_rows`` labelled documents."""
    sample = training_sample(docs, labels, "toxic", max_rows)
    lexicon = learn_lexicon(sample)
    features = F.pandas_udf(lambda texts: pd.Series(list(Features(lexicon).table(texts))), "array<double>")
    x, y = feature_rows(sample, features("text"))
    calibrate = np.random.default_rng(7).random(len(y)) < 1 / 3
    trees = fit_trees(x[~calibrate], y[~calibrate], depth=3)
    knots, shares = fit_isotonic(trees.probability(x[calibrate]), y[calibrate]) if len(y) else ([0, 1], [0, 0.5])

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = Features(lexicon)
        for texts in batches:
            yield pd.Series(np.interp(trees.probability(rows.table(texts)), knots, shares))

    return F.pandas_udf(score, "double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose score reaches ``threshold``."""
    return docs.where(toxicity_scorer(docs, labels)(F.col("text")) < threshold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from training, its toxicity score and the verdict."""
    docs = read_table(spark, folder, "documents")
    score: Column = toxicity_scorer(docs, read_table(spark, folder, "labels"))(F.col("text"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
