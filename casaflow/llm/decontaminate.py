"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words of every item. Documents stream through it
word by word; the state reached tells the longest run, ending at this word, that also
occurs in an item. Where that run reaches the window length (or is a whole shorter
item), its words are hit.

Items are split into blocks of at most ``BLOCK_WORDS`` words, one automaton each. A
block's automaton is broadcast (below 100 bytes a word), so what a task holds doesn't
grow with the benchmark; the documents pass the blocks one after the other.

Defined results for odd input: null texts have no words and are never hit; items
without words match nothing; an item without an id still marks words but is not
listed; repeated rows give repeated results; with an empty benchmark nothing is hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.text import cut_lineage, read_table

WINDOW = 10
BLOCK_WORDS = 1_000_000
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
#: The same words in a text itself.
WORD = re.compile("[^\\x00-/:-@\\[-`{-\\x7f]+")
HITS = (
    "struct<n_words:long,starts:array<int>,ends:array<int>,items:array<string>,"
    "first_chars:array<int>,last_chars:array<int>>"
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.word_ids = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in items for w in words), 1)}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, int, str | None]] = []  # state, length of the match, item
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, self.word_ids[word])
                if at >= window or at == len(words):
                    ends.append((state, min(at, window), item))
        #: By state: the items with a window that is the given number of last words there.
        self.windows: dict[int, list[tuple[int, set[str]]]] = {}
        for state, size, item in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            known = dict(self.windows.get(state, []))
            known.setdefault(size, set()).update([] if item is None else [item])
            self.windows[state] = sorted(known.items(), reverse=True)
        self.shortest = min((size for _, size, _ in ends), default=0)
        self.found = self._inherit()

    def _extend(self, last: int, word: int) -> int:
        """The state for the current item's words so far and ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add({}, self.length[last] + 1, 0)
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            to = self.next[state][word]
            self.link[new] = to if self.length[to] == self.length[state] + 1 else self._split(state, word, to)
        return new

    def _add(self, moves: dict[int, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, to: int) -> int:
        """Give the runs of ``to`` that fit ``state`` a state of their own."""
        copy = self._add(dict(self.next[to]), self.length[state] + 1, self.link[to])
        self.link[to] = copy
        while state != -1 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _inherit(self) -> list[int]:
        """For each state, the nearest state on its suffix path that has windows, or -1."""
        found = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found[state] = state if state in self.windows else found[self.link[state]]
        return found

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit runs of words, as (start, end) in order without overlaps, and the items found."""
        if not self.shortest or len(words) < self.shortest:
            return [], set()
        ids = np.fromiter(map(self.word_ids.get, words, [0] * len(words)), np.int32, len(words))
        # Only unbroken runs of benchmark words can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        long_enough = stops - starts >= self.shortest
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, stop in zip(starts[long_enough].tolist(), stops[long_enough].tolist(), strict=True):
            state, matched = 0, 0
            for at, word in enumerate(ids[start:stop].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                if matched >= self.shortest:
                    self._collect(state, matched, at, spans, items)
        return spans, items

    def _collect(self, state: int, matched: int, at: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        hit = 0
        state = self.found[state]
        while state != -1:
            for size, names in self.windows[state]:
                if size <= matched:
                    hit = max(hit, size)
                    items |= names
            state = self.found[self.link[state]]
        if hit:
            start = at - hit
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, at))


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in blocks of a bounded number of words; a longer item is a block of its own. At least one block."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).toLocalIterator():
        words = split_words(row["text"])
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        if words:
            block.append((row["item"], words))
            size += len(words)
    yield block


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` plus the struct ``hits``: ``n_words``, the hit runs of words as ``starts`` and ``ends``
    (exclusive), the same runs in code points as ``first_chars`` and ``last_chars`` (exclusive), and the
    ids of the ``items`` found. A column of ``docs`` called ``hits`` gives way to it."""
    found = docs
    for block in _blocks(items, item_id, item_text, block_words):
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        first = found is docs
        if not first:  # a task then holds one automaton at a time
            found = cut_lineage(found)
        known = F.lit(None).cast(HITS) if first else F.col("hits")
        found = found.withColumn("hits", _search(automaton)(F.col(text), known))
    return found


def _search(automaton: Broadcast):
    """A function of texts and of the hits known from earlier blocks."""

    @F.pandas_udf(HITS)
    def search(texts: pd.Series, known: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, starts, ends, names in zip(texts, known["starts"], known["ends"], known["items"], strict=True):
            words = split_words(text)
            spans, items = automaton.value.match(words)
            if names is not None:
                spans, items = merge_spans([*spans, *zip(starts, ends, strict=True)]), items.union(names)
            places = [m.span() for m in WORD.finditer(text)] if spans else []
            rows.append((
                len(words), [a for a, _ in spans], [b for _, b in spans], sorted(items),
                [places[a][0] for a, _ in spans], [places[b - 1][1] for _, b in spans],
            ))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items", "first_chars", "last_chars"])

    # Otherwise a filter on the result and the result itself would each run the search.
    return search.asNondeterministic()


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _without_hits(text: Column) -> Column:
    """The text without its hit runs: what stands before each of them, then the rest."""
    first, last = F.col("hits.first_chars"), F.col("hits.last_chars")
    before = F.transform(
        first, lambda start, i: F.substring(text, at := F.coalesce(F.get(last, i - 1), F.lit(0)) + 1, start + 1 - at)
    )
    return F.concat(F.array_join(before, ""), F.substring(text, F.element_at(last, -1) + 1, F.length(text)))


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5, **search) -> DataFrame:
    """``docs`` with every hit run of words cut out of its text; a document goes as a whole where
    more than ``max_coverage`` of its words are hit."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    found = find_items(rows, items, **search)
    hit = F.aggregate("hits.ends", F.lit(0), lambda n, x: n + x) - F.aggregate("hits.starts", F.lit(0), lambda n, x: n + x)
    clean = F.when(F.size("hits.starts") > 0, _without_hits(F.col("text"))).otherwise(F.col("text"))
    return found.where(hit <= max_coverage * F.col("hits.n_words")).select(
        *(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns)
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them repeat benchmark items, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    total = F.lit(0).cast("long")
    hit = F.aggregate("hits.ends", total, lambda n, x: n + x) - F.aggregate("hits.starts", total, lambda n, x: n + x)
    return found.select("doc_id", "hits.n_words", hit.alias("n_hit"), "hits.items").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
