"""Near-duplicate detection with a set similarity join.

A document is the set of its word shingles. Two documents are linked when the
Jaccard similarity of their sets reaches a threshold; a component is everything that
links connect.

Each of several trees branches the documents by minwise tokens of their sets. The first
``LEVELS`` tokens are each tree's own. A node that still has more than ``NODE_DOCS``
documents branches again: every document follows ``CHILDREN`` chosen tokens into as many
children, so that a linked pair rarely parts for good, however deep the tree gets. There are
enough trees for a linked pair to share a leaf with the stated chance.

A leaf is compared exhaustively, on full sets, and answers with a star: every linked
document and the smallest id of its group, never pairs. Leaves of different trees with the
same documents are compared once. Equal sets are one document to the trees, so exact copies
cost nothing.

Documents that stay together whatever the token are copies of each other. Blocks with some
common pivot documents connect most of them cheaply. An exact prefix join then finds every
link that is left between them: linked sets have one of their rarest shingles in common.

Defined results for odd input: a null, empty or blank text has an empty set and is
linked with nothing; a text with fewer words than a shingle is one shingle; rows that
repeat an id and text are the same document; a null id ranks after every other
id. Only the id and text columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.text import cut_lineage, drop_rows, key_bitmaps, read_table, where_in_bitmaps

LEVELS = 3
CHILDREN = 2
#: Further levels of a tree. Documents that are in a large node even then are joined exactly.
MORE_LEVELS = 4
#: A token splits a node if no more of its documents than this choose the same one.
SPLIT_PERCENT = 85
NODE_DOCS = 1_000
#: Shingles of all documents of a node; bounds the memory of a comparison.
NODE_SHINGLES = 1_000_000
PIVOTS = 32
#: Shingle frequencies are counted in 2 ** SLOT_BITS slots. They only order shingles, so shared slots do no harm.
SLOT_BITS = 18
SKETCH = "struct<n:long,set_a:long,set_b:long,nodes:array<long>,tokens:array<int>>"

ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over their range."""
    x = (x ^ (x >> np.uint64(32))) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes. Words are lower-cased in A-Z only."""

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        known = self.known
        if len(known) > 100_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        count = max(1, len(hashes) - self.width + 1) if len(hashes) else 0
        total = np.full(count, len(hashes) if len(hashes) < self.width else self.width, np.uint64)
        for i in range(min(self.width, len(hashes))):
            total = mix(total + hashes[i : i + count])
        return np.unique(total)


def staying_together(similarity: float) -> float:
    """The chance that a pair at the threshold shares a leaf below a node, at any depth.

    It is lost where it parts in every child: the chance q of that solves q = (1 - s + s q) ** CHILDREN."""
    lost = 0.0
    for _ in range(200):
        lost = (1 - similarity + similarity * lost) ** CHILDREN
    return 1 - lost


def trees_needed(similarity: float, recall: float) -> int:
    """Trees so that a pair at the threshold shares a leaf in one of them with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS * staying_together(similarity)))


def minwise_tokens(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The token that each level of each tree chooses. Every one has a minwise hash of its own, so trees are
    independent for sets of any size."""
    parts = np.split(found, range(10_000, len(found), 10_000))
    return np.min([np.multiply.outer(factors, part).min(-1) for part in parts], axis=0)


def tree_nodes(tokens: np.ndarray) -> np.ndarray:
    """The node of a set in each tree after its own levels."""
    nodes = np.arange(len(tokens), dtype=np.uint64)
    for level in range(LEVELS):
        nodes = mix(nodes + tokens[:, level])
    return nodes


def tree_factors(trees: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 64, (trees, LEVELS), np.uint64) | np.uint64(1)


def _sketcher(width: int, trees: int):
    factors = tree_factors(trees)

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text)
                if not len(found):
                    rows.append((0, 0, 0, [], []))
                    continue
                a, b = np.bitwise_xor.reduce(found), np.bitwise_xor.reduce(mix(found))
                tokens = minwise_tokens(found, factors)
                rows.append((
                    len(found), *np.array([a, b]).view(np.int64).tolist(), tree_nodes(tokens).view(np.int64),
                    (mix(tokens.ravel()) >> np.uint64(32)).astype(np.uint32).view(np.int32),
                ))
            yield pd.DataFrame(rows, columns=["n", "set_a", "set_b", "nodes", "tokens"])

    return F.pandas_udf(sketch, SKETCH)


def _fits() -> Column:
    return (F.col("docs") <= NODE_DOCS) & ((F.col("shingles") <= NODE_SHINGLES) | (F.col("docs") == 2))


def _leaves(heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id, node`` for leaves of at least two documents, and ``id, node, docs, shingles`` for nodes that branching
    doesn't split."""
    nodes = heads.select("id", "n", F.posexplode("nodes").alias("tree", "node")).withColumn("within", F.lit(None).cast("long"))
    leaves, stuck = [], []
    for level in range(MORE_LEVELS + 1):
        sizes = cut_lineage(
            nodes.groupBy("node").agg(
                F.count("*").alias("docs"), F.sum("n").alias("shingles"), F.max("within").alias("within"),
                F.bit_xor(F.xxhash64("id")).alias("who"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("who2"),
            ).where("docs > 1")
        )
        small = sizes.where(_fits()).groupBy("docs", "who", "who2").agg(F.min("node").alias("node")).select("node")
        leaves.append(nodes.join(small, "node").select("id", "node"))
        # A child with nearly all of its parent's documents would only repeat it.
        split = F.col("within").isNull() | (100 * F.col("docs") <= SPLIT_PERCENT * F.col("within")) if level < MORE_LEVELS else F.lit(False)
        large = sizes.where(~_fits()).withColumn("split", split)
        kept = large.where("NOT split").select("node", "docs", "shingles")
        stuck.append(nodes.join(kept, "node").select("id", "node", "docs", "shingles"))
        again = cut_lineage(large.where("split").select("node", F.col("docs").alias("within")))
        if again.isEmpty():
            break
        nodes = cut_lineage(_children(nodes.drop("within").join(again, "node"), heads, level))
    return reduce(DataFrame.union, leaves), reduce(DataFrame.union, stuck)


def _children(parents: DataFrame, heads: DataFrame, level: int) -> DataFrame:
    """The children that the documents of some nodes go to, by tokens that their tree has not used above."""
    def child(k: int) -> Column:
        chosen = F.pmod(LEVELS * (F.col("tree") + 1) + CHILDREN * level + k, F.size("tokens"))
        return F.xxhash64("node", F.lit(k), F.get("tokens", chosen))

    every = F.explode(F.array(*map(child, range(CHILDREN)))).alias("child")
    return parents.join(heads.select("id", "tokens"), "id").select("id", "n", "tree", every, "within").withColumnRenamed("child", "node")


def _blocks(level: DataFrame) -> DataFrame:
    """Deals large nodes into blocks; about ``PIVOTS`` documents of a node are in all of them.

    Half of the nodes are enough, since an exact join finds the links that are left."""
    level = level.where(F.pmod("node", F.lit(2)) == 0)
    blocks = F.ceil(F.greatest(F.col("docs") * 2 / NODE_DOCS, F.col("shingles") * 2 / NODE_SHINGLES)).cast("int")
    place = F.xxhash64("id", "node")
    everywhere = F.pmod(place, F.greatest(F.col("docs") / PIVOTS, F.lit(1)).cast("long")) == 0
    mine = F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64(place), blocks).cast("int")))
    return level.select("id", "node", F.explode(mine).alias("block")).select("id", F.xxhash64("node", "block").alias("node"))


def _shingle_order(texts: DataFrame, width: int) -> np.ndarray:
    """The rank of each slot of shingles, rarest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, uses = Shingler(width), np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(uses, (shingles(text) >> np.uint64(64 - SLOT_BITS)).astype(int), 1)
        slots = np.flatnonzero(uses)
        yield pd.DataFrame({"slot": slots, "uses": uses[slots]})

    counts = texts.select("text").mapInPandas(count, "slot long, uses long").groupBy("slot").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.zeros(1 << SLOT_BITS, np.int64)
    uses[counts["slot"]] = counts["uses"]
    rank = np.empty(len(uses), np.int32)
    rank[np.argsort(uses, kind="stable")] = np.arange(len(uses), dtype=np.int32)
    return rank


def _prefixes(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, n, token, inner``: the rarest shingles of each set, as many as linked sets need to have one in common.

    Shingles before the first common one are in one set only. Both sets together can't have more of them than
    a share of their sizes, so at least one set has the common shingle in its ``inner``, shorter part."""
    rank = _shingle_order(texts, width)

    def rarest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingles = Shingler(width)
        for batch in batches:
            found = [shingles(text) for text in batch]
            orders = [np.argsort(rank[(f >> np.uint64(64 - SLOT_BITS)).astype(int)], kind="stable") for f in found]
            yield pd.Series([f[o[: len(f) * (100 - percent) // 100 + 1]].view(np.int64) for f, o in zip(found, orders, strict=True)])

    tokens = F.pandas_udf(rarest, "array<long>")(F.col("text"))
    inner = F.col("pos") * (100 + percent) <= F.col("n") * (100 - percent)
    return texts.select("id", "n", F.posexplode(tokens).alias("pos", "token")).select("id", "n", "token", inner.cast("int").alias("inner"))


def _unsettled(prefixes: DataFrame) -> DataFrame:
    """``id, node``: nodes of bounded size in which all documents meet that share a token and may be linked,
    but have different roots so far.

    Of such a pair one is inner, and one is outside the token's largest component. The smaller of these two
    groups are the hubs, and only pairs with a hub are brought together."""
    parts = prefixes.groupBy("token", "root").agg(
        F.count("*").alias("docs"), F.sum("n").alias("shingles"), F.sum("inner").alias("inners"),
        F.bit_xor(F.xxhash64("id", "inner")).alias("who"), F.bit_xor(F.xxhash64("inner", "id")).alias("who2"),
    )
    tokens = parts.groupBy("token").agg(
        F.count("*").alias("roots"), F.max(F.struct("docs", "root")).alias("most"),
        *(F.sum(c).alias(c) for c in ("docs", "shingles", "inners")), *(F.bit_xor(c).alias(c) for c in ("who", "who2")),
    ).where("roots > 1 AND inners > 0")
    others = F.col("docs") - F.col("most.docs")

    def blocks(docs: Column) -> Column:
        share = F.greatest(F.lit(2 / NODE_DOCS), F.col("shingles") / F.col("docs") * 2 / NODE_SHINGLES)
        return F.when(_fits(), 1).otherwise(F.ceil(docs * share)).cast("int")

    plans = tokens.select(
        "who", "who2", F.struct(
            "token", F.col("most.root").alias("most"), (F.col("inners") <= others).alias("by_inner"),
            blocks(F.least("inners", others)).alias("hub_blocks"), blocks(F.col("docs")).alias("blocks"),
        ).alias("plan"),
    ).groupBy("who", "who2").agg(F.min("plan").alias("plan")).select("plan.*")
    hub = F.when(F.col("by_inner"), F.col("inner") == 1).otherwise(F.col("root") != F.col("most"))
    mine, mine_as_hub = F.pmod(F.xxhash64("id", "token"), "blocks"), F.pmod(F.xxhash64("token", "id"), "hub_blocks")

    def every(count: str, node: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), lambda i: node(i.cast("long")))

    nodes = F.concat(
        every("hub_blocks", lambda i: F.xxhash64("token", i, mine)),
        F.when(hub, every("blocks", lambda i: F.xxhash64("token", mine_as_hub, i))).otherwise(F.array().cast("array<long>")),
    )
    return prefixes.join(plans, "token").select("id", F.explode(nodes).alias("node"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set that links connect it with. Exhaustive, on full sets."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1  # other shingles are in no intersection
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = max(1, 4_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        part = np.zeros((len(sets), min(step, int(column[-1]) + 1 - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        new = np.where(linked, first, len(sets)).min(1)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _comparer(width: int, percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows sorted by node, in batches that may end inside a node."""
        shingles, rest = Shingler(width), None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ends = np.flatnonzero(np.diff(rest["node"].to_numpy())) + 1
            if len(ends):
                yield links(rest.iloc[: ends[-1]], ends, shingles)
                rest = rest.iloc[ends[-1] :]
        if rest is not None and len(rest):
            yield links(rest, np.array([len(rest)]), shingles)

    def links(rows: pd.DataFrame, ends: np.ndarray, shingles: Shingler) -> pd.DataFrame:
        ids, texts, found = rows["id"].to_numpy(), rows["text"].to_numpy(), []
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            order = start + np.argsort(ids[start:end])
            first = link_sets([shingles(text) for text in texts[order]], percent)
            other = np.flatnonzero(first != np.arange(len(first)))
            found.append(np.stack([ids[order][other], ids[order][first[other]]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return compare


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` (the smallest id reachable) for every id in ``links`` of ``a`` and a smaller ``b``.

    Each round hangs the larger neighbours of every id, then its smaller ones, under its smallest
    neighbour; the chains shorten until only stars are left."""
    links = cut_lineage(links.distinct())
    state = None
    while True:
        summary = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = summary
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.min("a")).alias("root"))
        larger = both.join(least, both["a"] == least["at"]).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        parent = larger.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("root"))
        smaller = larger.join(parent, larger["a"] == parent["at"])
        hung = smaller.select("b", "root").union(smaller.select("a", "root")).toDF("a", "b")
        links = cut_lineage(hung.where("a != b").distinct())


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
    recall: float = 0.99999,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles``, ``component_id`` and ``stays``.

    ``width`` words make a shingle; ``percent`` is the least similarity of a link. The document with the
    smallest id of a component stays; ``row_key`` tells rows apart whose ids repeat."""
    no_id = F.lit((1 << 63) - 1)
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc"), _row_key(id_col, text_col).alias("row"),
        F.col(text_col).alias("text"),
    )
    similarity = percent / 100
    sketch = _sketcher(width, trees_needed(similarity, recall))(F.col("text"))
    sketches = cut_lineage(texts.select("doc", "row", sketch.alias("s")).select("doc", "row", "s.*"))
    # From here a set stands for all documents that have it; its first hash is its id.
    sets = sketches.where("n > 0").groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc", "row", "n", "nodes", "tokens")).alias("head")
    )
    heads = cut_lineage(sets.select(F.col("set_a").alias("id"), "head.*"))

    def text_of(some: DataFrame) -> DataFrame:
        wanted = cut_lineage(some.join(heads.select("id", "n", "row"), "id").withColumnRenamed("row", "key"))
        candidates = where_in_bitmaps(texts.select(F.col("row").alias("key"), "text"), "key", key_bitmaps(wanted, "key"))
        return candidates.join(wanted, "key").drop("key")

    def links(nodes: DataFrame) -> DataFrame:
        together = text_of(nodes.groupBy("id").agg(F.collect_set("node").alias("nodes"))).select("id", "text", F.explode("nodes").alias("node"))
        together = together.repartition("node").sortWithinPartitions("node")
        return together.mapInPandas(_comparer(width, percent), "a long, b long").where("a != b")

    small, large = _leaves(heads)
    large = cut_lineage(large)
    if large.isEmpty():
        roots = connected_components(links(small))
    else:
        roots = connected_components(links(small.union(_blocks(large))))
        crowd = cut_lineage(text_of(large.select("id").distinct()).dropDuplicates(["id"]))
        prefixes = _prefixes(crowd, width, percent).join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        more = links(_unsettled(cut_lineage(prefixes)))
        roots = connected_components(roots.toDF("a", "b").union(more))

    rooted = heads.select("id", F.struct("doc", "row").alias("first")).join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    keeper = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    found = rooted.join(keeper, "root").select(F.col("id").alias("set_a"), "keeper")
    alone = F.struct("doc", "row")
    grouped = sketches.select("doc", "row", "n", "set_a").join(found, "set_a", "left").withColumn(
        "keeper", F.when((F.col("n") == 0), alone).otherwise(F.col("keeper"))
    )
    return grouped.select(
        F.when(F.col("doc") != no_id, F.col("doc")).alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("keeper.doc") != no_id, F.col("keeper.doc")).alias("component_id"),
        (F.col("row") == F.col("keeper.row")).alias("stays"), F.col("row").alias("row_key"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with one document of each component, and rows that repeat an id and text once."""
    groups = cut_lineage(near_groups(docs, id_col, text_col, **limits).select(
        F.col(id_col).cast("long").alias("id"), F.col("row_key").alias("key"), "stays"
    ))
    repeated = groups.groupBy("id", "key").count().where("count > 1")
    return drop_rows(docs, [F.col(id_col).cast("long"), _row_key(id_col, text_col)], groups.where("NOT stays"), repeated)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its component under 3-word shingles and a similarity of 0.85, and whether it stays."""
    groups = near_groups(read_table(spark, folder, "documents"), width=3, percent=85)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
