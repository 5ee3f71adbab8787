"""Personal data: patterns find protected entities, corpus co-occurrence finds the terms that give them away.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Each value found is a protected entity. The words of all texts that hold it are then
weighed by what they disclose about it: the pointwise mutual information of word and
entity, as a share of the entity's own information content (1: whoever reads the
word knows the entity). Words at or above a threshold are protected as well, in all
documents that hold the entity: they are generalised to ``[TERM]``, as entities are
generalised to their kind.

All counts are of different texts, so copied documents neither prove nor hide
anything. Offsets are code points, the end is exclusive.

Defined results for odd input: a null text is empty and has no spans; repeated rows
give repeated results; a null id is kept. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.text import cut_lineage, let, read_table

KINDS = ("email", "ip", "card", "phone")
WORD = r"\p{L}{3,}"
#: A word that stands alone, not inside an address or a longer name.
WHOLE_WORD = r"(?<![\p{L}\p{N}._%+@-])\p{L}{3,}+(?![\p{N}_%+@]|[.-][\p{L}\p{N}])"
SPAN = "array<struct<start:int,end:int,value:string>>"

#: Stands for a separator between two characters of a match, so that patterns need no nested
#: repetition, which the regex engine would evaluate recursively on long runs.
JOIN = "\x01"


def _spans(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Start, end and value of each match of ``pattern`` that passes ``valid``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value")),
        lambda x, i: F.struct(i.alias("at"), F.length(x["before"]).alias("gap"), x["value"].alias("value")),
    )

    def place(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda x: x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0)))
        kept = F.filter(pairs, lambda x: F.coalesce(valid(x["value"]), F.lit(False)))

        def span(pair: Column, before: Column) -> Column:
            start = before + pair["gap"]
            return F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))

        return let(kept, lambda some: F.when(F.size(some) > 0, _sums_before(sizes, some, span)).otherwise(F.array().cast(SPAN)))

    return let(pairs, place)


def _sums_before(sizes: Column, pairs: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of each pair and the sum of all ``sizes`` before its place ``at``.

    Sums are known at the start of each block of as many sizes as there are blocks, so a pair adds up one block at most."""
    def total(sizes: Column, start: Column, count: Column) -> Column:
        return F.aggregate(F.slice(sizes, start + 1, count), F.lit(0), lambda a, b: a + b)

    def in_blocks(sizes: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(sizes))).cast("int")

        def place(width: Column) -> Column:
            starts = F.transform(F.sequence(F.lit(0), width), lambda block: total(sizes, F.lit(0), block * width))
            return let(starts, lambda starts: F.transform(pairs, lambda x: use(
                x, F.get(starts, (x["at"] / width).cast("int")) + total(sizes, x["at"] - x["at"] % width, x["at"] % width)
            )))

        return let(width, place)

    return let(sizes, in_blocks)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.try_cast("int"))
    weighed = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, d * 2 - 9).otherwise(d * 2))
    )
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def find_entities(text: Column) -> Column:
    """``struct<email, ip, card, phone>``, each an array of spans in order."""
    plain = F.translate(F.coalesce(text, F.lit("")), JOIN, "\x02")
    none = F.array().cast(SPAN)

    # A match starts where a run of its characters starts, or where the last match ended.
    domain = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", JOIN)
    local = rf"A-Za-z0-9._%+{JOIN}-"
    email = rf"(?:\G|(?<![{local}]))[{local}]++@[A-Za-z0-9-]++{JOIN}[A-Za-z0-9{JOIN}-]++"
    ip = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
    joined = F.regexp_replace(plain, r"(?<=[0-9])[ -](?=[0-9])", JOIN)
    card = rf"(?<![0-9{JOIN}])[0-9](?:{JOIN}?[0-9]){{12,18}}(?![0-9{JOIN}])"
    phone = r"\+[0-9][ ().0-9-]+[0-9]"

    def when(hint: str, spans: Column) -> Column:
        return F.when(plain.rlike(hint), spans).otherwise(none)

    return F.struct(
        F.when(F.contains(plain, F.lit("@")), _spans(domain, email, lambda v: v.isNotNull())).otherwise(none).alias("email"),
        when(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", _spans(plain, ip, _octets)).alias("ip"),
        when(r"[0-9][0-9 -]{11}", _spans(joined, card, _luhn)).alias("card"),
        when(r"\+[0-9]", _spans(plain, phone, lambda v: F.length(_digits(v)).between(9, 15))).alias("phone"),
    )


def _with_entities(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, version, found, text`` per row; the text only where something was found."""
    found = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
        find_entities(F.col(text_col)).alias("found"), F.col(text_col).alias("text"),
    )
    some = sum((F.size(F.col("found")[kind]) for kind in KINDS), F.lit(0)) > 0
    return cut_lineage(found.withColumn("text", F.when(some, F.col("text"))))


def _tagged(spans: dict[str, Column]) -> Column:
    """All spans in one array, kind by kind, each with its kind."""

    def of(kind: str, column: Column) -> Column:
        return F.transform(column, lambda x: F.struct(x["start"], x["end"], x["value"], F.lit(kind).alias("kind")))

    return F.concat(*(of(kind, column) for kind, column in spans.items()))


def _entity_rows(rows: DataFrame) -> DataFrame:
    """``id, version, entity``, once for each entity of a row."""
    tagged = _tagged({kind: F.col("found")[kind] for kind in KINDS})
    entities = F.array_distinct(F.transform(tagged, lambda x: F.concat_ws(":", x["kind"], F.lower(x["value"]))))
    return rows.where("text IS NOT NULL").select("id", "version", F.explode(entities).alias("entity"))


def _words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def disclosing_terms(
    docs: DataFrame, rows: DataFrame, text_col: str = "text", min_contexts: int = 2, threshold: float = 0.8
) -> DataFrame:
    """``entity, term, disclosure`` for terms that give an entity away, from counts over the different texts of
    ``docs``. ``rows`` has the entities of each."""
    held = _entity_rows(rows).select("version", "entity").distinct()
    seen = held.groupBy("entity").agg(F.count("*").alias("entity_count")).where(F.col("entity_count") >= min_contexts)
    entities = held.join(seen, "entity").groupBy("version").agg(F.collect_list("entity").alias("entities"))
    together = (
        rows.where("text IS NOT NULL").select("version", "text").join(entities, "version").dropDuplicates(["version"])
        .select(F.explode("entities").alias("entity"), _words("text").alias("words"))
        .select("entity", F.explode("words").alias("term"))
        .groupBy("entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= min_contexts)
    )
    texts = docs.select(F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    counts = (
        texts.dropDuplicates(["version"]).select(F.explode(_words("text")).alias("term"))
        .groupBy(F.xxhash64("term").alias("term_key")).agg(F.count("*").alias("term_count"))
    )
    total = rows.select("version").distinct().agg(F.count("*").alias("total"))
    information = F.log2(F.col("total") / F.col("entity_count"))
    return (
        together.withColumn("term_key", F.xxhash64("term")).join(counts, "term_key").join(seen, "entity")
        .crossJoin(F.broadcast(total))
        .withColumn("disclosure", F.try_divide(F.log2(F.col("both") / F.col("term_count")) + information, information))
        .where(F.col("disclosure") >= threshold)
        .select("entity", "term", "disclosure")
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Per row of ``docs``: the id and arrays of spans ``email, ip, card, phone, term``."""
    rows = _with_entities(docs, id_col, text_col)
    entities = _entity_rows(rows)
    terms = disclosing_terms(docs, rows, text_col, **limits)
    listed = (
        entities.select("id", "version", "entity").distinct().join(terms, "entity")
        .groupBy(F.col("id").alias("in_id"), F.col("version").alias("in_version"))
        .agg(_dealt(F.collect_set("term")).alias("terms"))
    )
    none = F.array().cast(SPAN)
    same = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("version") == F.col("in_version"))
    term_spans = _spans(F.col("text"), WHOLE_WORD, lambda word: _is_dealt(F.lower(word), F.col("terms")))
    return rows.join(listed, same, "left").select(
        F.col("id").alias(id_col), *(F.col("found")[kind].alias(kind) for kind in KINDS),
        F.when(F.col("terms").isNotNull(), term_spans).otherwise(none).alias("term"),
    )


def _place(term: Column, places: Column) -> Column:
    return F.pmod(F.xxhash64(term), places).cast("int")


def _dealt(terms: Column) -> Column:
    """The terms in as many short lists as the square root of their number, so that a word is looked up in one of them."""
    def deal(all_terms: Column) -> Column:
        places = F.ceil(F.sqrt(F.size(all_terms))).cast("int")
        return F.transform(F.sequence(F.lit(0), places - 1), lambda at: F.filter(all_terms, lambda term: _place(term, places) == at))

    return let(terms, deal)


def _is_dealt(word: Column, lists: Column) -> Column:
    return F.array_contains(F.get(lists, _place(word, F.size(lists))), word)


def sanitise(text: Column, spans: dict[str, Column]) -> Column:
    """The text with each span replaced by its kind in brackets, e.g. ``[EMAIL]``; overlaps merge into the first."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        longer = F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"))
        merged = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] < state["at"], merged).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        F.array_sort(_tagged(spans)), start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )


def _listed(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    spans = _tagged({kind: F.col(kind) for kind in kinds})
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many values of each kind it holds, a digest of their places, and all protected spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(KINDS), 256).alias("base_sha256"),
        _listed((*KINDS, "term")).alias("spans"),
    )
