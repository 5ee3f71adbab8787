"""Token counts: an exact histogram of encoded lengths that answers totals for every context limit.

Documents are encoded once. Only the histogram, with one row for each length that
occurs, is shuffled and summed. Its suffix sums give, for a context of any length, how
many documents reach it and how many tokens remain when longer documents are cut there.

Defined results for odd input: null and empty texts have length 0; repeated rows count
each; an empty table has an empty histogram. Only the text column is read.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.text import cut_lineage, read_table

#: How byte-level BPE vocabularies of this kind split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths are summed in blocks first, so that no task needs the whole histogram in order.
BLOCK = 1_024


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file; each Python worker reads it once."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_length(text: Column, vocabulary: str | None = None) -> Column:
    """The number of tokens of a text. ``vocabulary`` is a rank file that every executor can read."""
    path = vocabulary or default_vocabulary()

    def lengths(texts: pd.Series) -> pd.Series:
        encode = load_encoding(path).encode_ordinary
        return pd.Series([len(encode(text)) if text else 0 for text in texts], dtype="int64")

    return F.pandas_udf(lengths, "long")(text)


def length_report(lengths: DataFrame) -> DataFrame:
    """From rows of ``length``: per length that occurs, as a context limit,

    ``documents`` of that length, ``share_within`` (the quantile of the limit),
    ``documents_longer``, ``tokens_within`` (of documents that fit whole) and
    ``tokens_truncated`` (of all documents, cut to the limit)."""
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    # Stored, because it is used twice and the documents should be encoded once.
    histogram = cut_lineage(counts.withColumn("block", (F.col("length") / BLOCK).cast("long")))
    tokens = F.col("length") * F.col("documents")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("block_docs"), F.sum(tokens).alias("block_tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    later = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(after), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_tokens").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("block_docs").over(everything).alias("all_docs"), F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_docs")
    tokens_longer = F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("later_tokens")
    return (
        histogram.join(later, "block")
        .withColumn("documents_longer", docs_longer).withColumn("tokens_within", F.col("all_tokens") - tokens_longer)
        .select(
            "length", "documents", (1 - F.col("documents_longer") / F.col("all_docs")).alias("share_within"),
            "documents_longer", "tokens_within",
            (F.col("tokens_within") + F.col("length") * F.col("documents_longer")).alias("tokens_truncated"),
        )
    )


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """The length report of all documents under a byte-level vocabulary of 50,000 tokens."""
    docs = read_table(spark, folder, "documents")
    return length_report(docs.select(token_length(F.col("text")).alias("length")))
