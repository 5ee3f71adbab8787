"""Quality rules: plain limits on a text, and how far its distributions are from its language's.

The rules count words, symbols, repeated lines and words in repeated windows of words. A
text that passes them is then compared with a reference for its language, in two histograms:
classes of characters, and the language's most common words with one bin for all others. The
Jensen-Shannon distance (0: the same distribution, 1: nothing in common) must stay below a
limit for each. Texts with few words aren't compared, since their histograms say little.

References are counted over all documents. The ``LANGUAGES`` most frequent languages have one
each, and all other documents share one, so the table of references is small enough to be
broadcast whatever the column holds.

Defined results for odd input: a null or blank text has no words and fails; a null language
counts as an infrequent one; repeated rows give repeated results. Only the named columns are
read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.llm.text import ASCII_SPACE, cut_lineage, let, read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

LANGUAGES = 200
COMMON_WORDS = 30
#: Texts need this many words to be compared with their language.
MIN_COMPARED = 50
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.6
#: Classes of characters, each without those before it: small and capital letters, digits, marks of a sentence,
#: all others but white space.
CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", r"""[.,;:!?'"()-]+""", r"[^ \t-\r]+")


def _single_spaces(text: Column) -> Column:
    """Every white space character as a space."""
    return reduce(lambda out, character: F.replace(out, F.lit(character), F.lit(" ")), ASCII_SPACE[1:], text)


def paired(values: Column, step: int) -> Column:
    """A hash of each value with the one ``step`` places on, if there is one."""
    return let(values, lambda x: F.transform(x, lambda a, i: F.xxhash64(a, F.get(x, i + step))))


def repeated_words(words: Column) -> Column:
    """How many words are in a window of ``WINDOW`` words that occurs at least twice."""

    def covered(starts: Column) -> Column:
        ahead = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(ahead, F.lit(0), lambda total, n: total + n)

    def starts(found: Column) -> Column:
        twice = F.filter(found, lambda x, i: (x["hash"] == F.get(found, i - 1)["hash"]) | (x["hash"] == F.get(found, i + 1)["hash"]))
        return F.array_sort(F.transform(twice, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        found = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(found, starts), covered))

    windows = F.slice(paired(paired(paired(words, 1), 2), 4), F.lit(1), F.size(words) - WINDOW + 1)
    return F.coalesce(F.when(F.size(words) > WINDOW, let(windows, count)), F.lit(0)).cast("long")


def rule_counts(text: Column) -> Column:
    """``struct<n_words, n_symbols, n_dup_lines, n_repeat_words, characters>`` of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            character_counts(text).alias("characters"),
        )

    return let(F.array_remove(F.split(_single_spaces(text), " "), ""), counts)


def character_counts(text: Column) -> Column:
    """How many characters of each class a text has."""

    def count(rest: Column, found: list[Column]) -> Column:
        if len(found) == len(CLASSES):
            return F.array(*found)
        left = F.regexp_replace(rest, CLASSES[len(found)], "")
        return let(left, lambda x: count(x, [*found, (F.length(rest) - F.length(x)).cast("long")]))

    return count(text, [])


def word_counts(text: Column, n_words: Column, common: Column) -> Column:
    """How often each common word occurs, then the number of all other words."""

    def count(known: Column) -> Column:
        def uses(word: Column) -> Column:
            gone = F.octet_length(known) - F.octet_length(F.replace(known, F.concat(F.lit(" "), word, F.lit(" "))))
            return (gone / (F.octet_length(word) + 2)).cast("long")

        return F.transform(common, uses)

    # Each word has a space of its own on both sides. One pass removes most of the text.
    spaced = F.concat(F.lit(" "), F.replace(_single_spaces(F.lower(text)), F.lit(" "), F.lit("  ")), F.lit(" "))
    others = F.concat(F.lit(r" (?!(?:\Q"), F.array_join(common, r"\E|\Q"), F.lit(r"\E) )[^ ]+ "))
    return let(let(F.regexp_replace(spaced, others, ""), count), lambda found: F.concat(found, F.array(n_words - _total(found))))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)


def divergence(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance of two histograms with the same bins."""

    def shares(histogram: Column) -> Column:
        return let(_total(histogram), lambda total: F.transform(histogram, lambda n: n / F.nullif(total, F.lit(0))))

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(let(counts, shares), let(reference, shares), lambda p, q: term(p, q) + term(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, characters, common, words``: each language's histograms. The row of language ``''`` is for all
    documents whose language isn't listed."""
    named = docs.where(F.col(lang_col) != "")
    frequent = named.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).limit(LANGUAGES)
    languages = [row[0] for row in frequent.collect()]
    texts = docs.where(F.col(text_col).isNotNull()).select(_listed(lang_col, languages), F.col(text_col).alias("text"))

    counts = texts.select("lang", F.posexplode(character_counts(F.col("text"))).alias("class", "size"))
    characters = counts.groupBy("lang", "class").agg(F.sum("size").alias("n")).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("class", "n"))).alias("characters")
    )
    # Each word of a language is one row, whatever its case. These rows are stored, so words are shuffled only once.
    split = F.explode(F.split(_single_spaces(F.lower("text")), " "))
    said = texts.select("lang", split.alias("word")).where("word != ''")
    uses = cut_lineage(said.groupBy("lang", "word").agg(F.count("*").alias("n")))
    by_use = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = uses.where(~F.contains("word", F.lit("\\"))).withColumn("rank", F.row_number().over(by_use)).where(F.col("rank") <= COMMON_WORDS).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("rank", "word", "n"))).alias("top"), F.sum("n").alias("top_uses")
    )
    rest = F.array(F.col("total") - F.col("top_uses"))
    words = uses.groupBy("lang").agg(F.sum("n").alias("total")).join(top, "lang").select(
        "lang", F.col("top.word").alias("common"), F.concat("top.n", rest).alias("words")
    )
    return cut_lineage(characters.withColumn("characters", F.col("characters.n")).join(words, "lang", "left"))


def _listed(lang_col: str, languages: list[str]) -> Column:
    return F.when(F.col(lang_col).isin(languages), F.col(lang_col)).otherwise("").alias("lang")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row of ``docs``: the id, the rules' counts, ``base_failed``, ``character_distance`` and ``word_distance``
    (null for texts that aren't compared), and ``kept``."""
    references = language_references(docs, text_col, lang_col)
    languages = [row[0] for row in references.select("lang").collect()]
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), _listed(lang_col, languages),
        rule_counts(F.col(text_col)).alias("counts"),
    )
    n_words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    compared = (n_words >= MIN_COMPARED) & ~failed
    characters = divergence(F.col("counts.characters"), F.col("characters"))
    words = divergence(word_counts(F.col("text"), n_words, F.col("common")), F.col("words"))
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return (
        rows.join(F.broadcast(references), "lang", "left")
        .select(
            F.col("id").alias(id_col), "counts.n_words", _total(F.col("counts.characters")).alias("word_chars"),
            "counts.n_symbols", "counts.n_dup_lines", "counts.n_repeat_words", failed.alias("base_failed"),
            F.when(compared, characters).alias("character_distance"),
            F.when(compared, words).alias("word_distance"),
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what the rules count, whether it fails them, its distances from its language and whether it stays."""
    return judge_texts(read_table(spark, folder, "documents"))
