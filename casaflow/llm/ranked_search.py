"""Ranked lexical search, term at a time with a limited set of accumulators.

All documents are ranked for each query item by the summed weights of the terms they
share; rare terms and short documents weigh more. Weights are whole numbers, so a score
is the same on every cluster.

Documents first become postings: their length and how often they hold each query term.
A task then takes an item's terms, rarest first, and adds up the documents' scores. Once
the terms that are left can't lift a new document to the item's k-th best partial score,
no more accumulators are made; the documents that have one are scored to the end, exactly.
The bar of earlier batches holds for later ones. Each task answers with its k best
documents for each item, and the best of these are the result.

Items are taken in blocks of a bounded size; only a block's terms are broadcast.

Defined results for odd input: a null text has no terms, and an item or document without
terms finds or is nothing; items that share an id are one item with the terms of all; a
null item id is an item of its own; documents are ranked row by row, so repeated rows take
several ranks; a null document id ranks after all others of its score. Other columns are not
read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.text import cut_lineage, read_table

#: Characters of query text whose terms are broadcast together.
BLOCK_CHARS = 5_000_000
NO_ID = (1 << 63) - 1
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


@dataclass
class Item:
    """A query: its terms, rarest first, and their weights."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def _postings(docs: DataFrame, id_col: str, text_col: str, terms: Broadcast) -> DataFrame:
    """``doc, n, terms, counts``: each document's length and its query terms."""

    @F.pandas_udf("struct<n:long,terms:array<int>,counts:array<int>>")
    def count(texts: pd.Series) -> pd.DataFrame:
        number, rows = terms.value, []
        for text in texts:
            words = split_terms(text)
            found = Counter(map(number.get, words, repeat(-1)))
            found.pop(-1, None)
            rows.append((len(words), np.fromiter(found, np.int32, len(found)), np.fromiter(found.values(), np.int32, len(found))))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc")
    return docs.select(doc, count(text_col).alias("found")).select("doc", "found.*").where("n > 0")


class BestDocuments:
    """The best documents of each item so far."""

    def __init__(self, items: list[Item], k: int):
        self.items, self.k = items, k
        self.docs = [np.empty(0, np.int64) for _ in items]
        self.scores = [np.empty(0, np.int64) for _ in items]

    def add(self, docs: np.ndarray, terms: np.ndarray, rows: np.ndarray, shares: np.ndarray) -> None:
        """Search some documents, given postings of ``terms`` in ``rows`` of ``docs`` with the share of the
        term's weight that each earns."""
        order = np.argsort(terms, kind="stable")
        terms, rows, shares = terms[order], rows[order], shares[order]
        known, starts = np.unique(terms, return_index=True)
        if not len(known):
            return
        most, ends = np.maximum.reduceat(shares, starts), np.append(starts[1:], len(terms))
        for at, item in enumerate(self.items):
            place = np.minimum(np.searchsorted(known, item.terms), len(known) - 1)
            here = known[place] == item.terms
            place, weights = place[here], item.weights[here]
            lists = [(rows[starts[p] : ends[p]], w * shares[starts[p] : ends[p]]) for p, w in zip(place, weights, strict=True)]
            self._merge(at, docs, self._accumulate(lists, weights * most[place], len(docs), self._bar(self.scores[at])))

    def _bar(self, scores: np.ndarray) -> int:
        """The k-th best score, which others must reach; 1 while fewer are known."""
        return max(1, int(np.partition(scores, -self.k)[-self.k])) if len(scores) >= self.k else 1

    def _accumulate(self, lists: list, bounds: np.ndarray, size: int, bar: int) -> np.ndarray:
        """The scores of documents that have an accumulator, 0 for others."""
        scores, left, open_ = np.zeros(size, np.int64), int(bounds.sum()), True
        for (rows, earned), bound in zip(lists, bounds, strict=True):
            if open_ and left < max(bar, int(scores.max())):
                open_ = left >= max(bar, self._bar(scores))
            if not open_:
                alive = scores[rows] > 0
                rows, earned = rows[alive], earned[alive]
            scores[rows] += earned
            left -= int(bound)
        return scores

    def _merge(self, at: int, docs: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= max(self._bar(scores), self._bar(self.scores[at])))
        docs, scores = np.append(self.docs[at], docs[good]), np.append(self.scores[at], scores[good])
        best = np.lexsort((docs, -scores))[: self.k]
        self.docs[at], self.scores[at] = docs[best], scores[best]


def _search(postings: DataFrame, items: Broadcast, k: int, documents: int, length: int) -> DataFrame:
    """``item, doc, score``: the best documents of each item in each task."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestDocuments(items.value, k)
        for batch in batches:
            sizes = batch["terms"].map(len).to_numpy()
            rows = np.repeat(np.arange(len(batch)), sizes)
            counts = np.concatenate([np.empty(0, np.int64), *batch["counts"]]).astype(np.int64)
            terms = np.concatenate([np.empty(0, np.int32), *batch["terms"]])
            spread = 10 + 90 * batch["n"].to_numpy() * documents // length
            best.add(batch["doc"].to_numpy(), terms, rows, 1_000_000_000 * counts // (1000 * counts + 8 * spread[rows]))
        for item, docs, scores in zip(items.value, best.docs, best.scores, strict=True):
            yield pd.DataFrame({"item": item.number, "doc": docs, "score": scores})

    return postings.mapInPandas(search, "item int, doc long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores for each item."""
    queries = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    chars = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("item"), F.lit(chars // block_chars + 1))
    found = [
        _search_block(docs, queries.where(block == number), k, id_col, text_col)
        for number in range(chars // block_chars + 1)
    ]
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (
        reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select(F.col("item").alias(item_id), "rank", F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "score")
    )


def _search_block(docs: DataFrame, queries: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    terms_of: dict = {}
    for row in queries.collect():
        terms_of.setdefault(row["item"], set()).update(split_terms(row["text"]))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*terms_of.values())))}
    postings = cut_lineage(_postings(docs, id_col, text_col, spark.sparkContext.broadcast(numbers)))
    documents, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    holders = np.zeros(len(numbers), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    searched = []
    for number, terms in enumerate(terms_of.values()):
        known = np.array(sorted(numbers[term] for term in terms), np.int32)
        known = known[np.argsort(holders[known], kind="stable")]
        searched.append(Item(number, known, weights[known]))
    names = spark.createDataFrame(
        list(enumerate(terms_of)), f"item int, name {queries.schema['item'].dataType.simpleString()}"
    )
    found = _search(postings, spark.sparkContext.broadcast(searched), k, documents, length)
    return found.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "doc", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the ten documents that match its terms best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
