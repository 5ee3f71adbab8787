"""Cleaning of both listing feeds: identifiers, addresses, statuses and attributes.

Each query here reads the raw feeds and returns one row per distinct raw
value (or per row) with the cleaned result, so a rule can be checked on its
own. The same Column rules are used by the stage jobs in ``casaflow.plans``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.functions import status as st
from casaflow.functions import text as tx
from casaflow.operators.events import _sql_list
from casaflow.sources.tables import read_table


def _a(spark, root):
    return read_table(spark, root, "status_events")


def _b(spark, root):
    return read_table(spark, root, "listing_snapshots")


# --------------------------------------------------------------- identifiers

def clean_apn(spark: SparkSession, root: str) -> DataFrame:
    """Feed A parcel numbers, normalised, with invalid ones blanked."""
    return (
        _a(spark, root).select(F.col("apn").alias("raw_apn")).where(F.col("raw_apn").isNotNull()).distinct()
        .withColumn("apn", tx.clean_apn(F.col("raw_apn")))
    )


CLEAN_APN_SQL = f"""
WITH r AS (SELECT DISTINCT apn AS raw_apn FROM status_events WHERE apn IS NOT NULL),
c AS (SELECT raw_apn, regexp_replace(lower(raw_apn), '[^a-z0-9]', '', 'g') AS a FROM r)
SELECT raw_apn, CASE WHEN regexp_matches(a, '^[01]*$') OR regexp_matches(a, '^[09]*$')
  OR NOT regexp_matches(a, '[1-9]') OR length(a) <= 5 OR contains(a, 'not') OR contains(a, 'acre')
  OR starts_with(a, '123') OR starts_with(a, '0123') OR a IN ({_sql_list(tx.APN_PLACEHOLDERS)})
  THEN NULL ELSE a END AS apn
FROM c
"""


def clean_street_number(spark: SparkSession, root: str) -> DataFrame:
    """Street numbers of both feeds as digits without leading zeros."""
    raw = (
        _a(spark, root).select("street_number").unionByName(_b(spark, root).select("street_number"))
        .where(F.col("street_number").isNotNull()).distinct()
    )
    return raw.select(
        F.col("street_number").alias("raw_number"),
        tx.clean_street_number(F.col("street_number")).alias("street_number"),
    )


CLEAN_STREET_NUMBER_SQL = """
WITH r AS (
  SELECT street_number FROM status_events WHERE street_number IS NOT NULL
  UNION SELECT street_number FROM listing_snapshots WHERE street_number IS NOT NULL
)
SELECT street_number AS raw_number,
  regexp_replace(regexp_replace(street_number, '[^0-9]', '', 'g'), '^0+', '') AS street_number
FROM r
"""


def clean_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw ZIP text of each feed reduced to a five-character postcode or NULL."""
    a = _a(spark, root).select(F.lit("a").alias("feed"), F.col("zip").alias("raw_zip"))
    b = _b(spark, root).select(F.lit("b").alias("feed"), F.col("zip").alias("raw_zip"))
    raw = a.unionByName(b).where(F.col("raw_zip").isNotNull()).distinct()
    return raw.withColumn(
        "zip5",
        F.when(F.col("feed") == "a", tx.zip5_feed_a(F.col("raw_zip"))).otherwise(tx.zip5_feed_b(F.col("raw_zip"))),
    )


CLEAN_ZIP_CODES_SQL = """
WITH r AS (
  SELECT DISTINCT 'a' AS feed, zip AS raw_zip FROM status_events WHERE zip IS NOT NULL
  UNION SELECT DISTINCT 'b', zip FROM listing_snapshots WHERE zip IS NOT NULL
)
SELECT feed, raw_zip, CASE
  WHEN feed = 'a' THEN substr(lower(raw_zip), 1, 5)
  WHEN regexp_matches(raw_zip, '^[0-9-]*$') THEN
    CASE WHEN length(split_part(raw_zip, '-', 1)) >= 5 THEN split_part(raw_zip, '-', 1)
         ELSE lpad(split_part(raw_zip, '-', 1), 5, '0') END
  END AS zip5
FROM r
"""


def clean_street_name(spark: SparkSession, root: str) -> DataFrame:
    """Feed B street names, suffixes and directions normalised for address matching."""
    cols = ["street_name", "street_suffix", "dir_prefix", "dir_suffix"]
    return (
        _b(spark, root).select(*cols).distinct()
        .withColumn("name_clean", tx.clean_street_name(F.col("street_name")))
        .withColumn("suffix_clean", tx.clean_street_suffix(F.col("street_suffix")))
        .withColumn("prefix_clean", tx.clean_direction(F.col("dir_prefix")))
        .withColumn("postfix_clean", tx.clean_direction(F.col("dir_suffix")))
    )


def _street_words_sql(expr: str) -> str:
    for word, short in tx.STREET_ABBREVIATIONS:
        expr = f"regexp_replace({expr}, '\\b{word}\\b', '{short}', 'g')"
    return expr


CLEAN_STREET_NAME_SQL = f"""
SELECT street_name, street_suffix, dir_prefix, dir_suffix,
  {_street_words_sql("regexp_replace(lower(street_name), '[^a-z0-9 ]', '', 'g')")} AS name_clean,
  {_street_words_sql("regexp_replace(lower(street_suffix), '[^a-z]', '', 'g')")} AS suffix_clean,
  CASE WHEN lower(dir_prefix) IN ({_sql_list(tx.COMPASS_POINTS)}) THEN lower(dir_prefix) END AS prefix_clean,
  CASE WHEN lower(dir_suffix) IN ({_sql_list(tx.COMPASS_POINTS)}) THEN lower(dir_suffix) END AS postfix_clean
FROM (SELECT DISTINCT street_name, street_suffix, dir_prefix, dir_suffix FROM listing_snapshots)
"""


def clean_unit(spark: SparkSession, root: str) -> DataFrame:
    """Unit designators of both feeds as bare alphanumerics."""
    raw = (
        _a(spark, root).select("unit").unionByName(_b(spark, root).select("unit"))
        .where(F.col("unit").isNotNull()).distinct()
    )
    return raw.withColumn("unit_clean", tx.clean_unit(F.col("unit")))


CLEAN_UNIT_SQL = """
WITH r AS (
  SELECT unit FROM status_events WHERE unit IS NOT NULL
  UNION SELECT unit FROM listing_snapshots WHERE unit IS NOT NULL
),
c AS (SELECT unit, lower(unit) AS low, regexp_replace(lower(unit), '[^a-z0-9]', '', 'g') AS bare FROM r)
SELECT unit, nullif(CASE WHEN regexp_matches(low, '^apt[ 0-9#]') THEN substr(bare, 4)
                         WHEN regexp_matches(low, '^unit[ 0-9#]') THEN substr(bare, 5)
                         ELSE bare END, '') AS unit_clean
FROM c
"""


def clean_locality(spark: SparkSession, root: str) -> DataFrame:
    """City, state and county of feed A rows; a missing state comes from the board name."""
    states = read_table(spark, root, "state_names")
    rows = _a(spark, root).select("city", "state", "county", "source_name").distinct()
    with_text = rows.withColumn("_s", tx.clean_state_text(F.col("state")))
    # The state list is a fixed 51-row table, so broadcasting it is bounded.
    lookup = F.broadcast(states.select(F.col("state_name").alias("_s"), F.col("state").alias("_code")))
    return (
        with_text.join(lookup, "_s", "left")
        .select(
            "city", "state", "county", "source_name",
            tx.clean_city(F.col("city")).alias("city_clean"),
            F.when(F.col("state").isNull(), F.substring(F.lower("source_name"), 1, 2))
            .otherwise(F.coalesce(F.col("_code"), F.col("_s"))).alias("state_clean"),
            tx.clean_county(F.col("county")).alias("county_clean"),
        )
    )


CLEAN_LOCALITY_SQL = """
WITH r AS (SELECT DISTINCT city, state, county, source_name FROM status_events),
c AS (SELECT *, regexp_replace(lower(state), '[^a-z ]', '', 'g') AS s FROM r)
SELECT c.city, c.state, c.county, c.source_name,
  regexp_replace(lower(c.city), '[^a-z ]', '', 'g') AS city_clean,
  CASE WHEN c.state IS NULL THEN substr(lower(c.source_name), 1, 2) ELSE coalesce(n.state, c.s) END AS state_clean,
  CASE WHEN NOT (contains(lower(c.county), 'other') OR contains(lower(c.county), 'out of'))
       THEN rtrim(split_part(regexp_replace(lower(c.county), '[^a-z-]', '', 'g'), 'county', 1)) END AS county_clean
FROM c LEFT JOIN state_names n ON n.state_name = c.s
"""


# ------------------------------------------------------------ status & type

def map_listing_status(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's raw status labels mapped to active, pending, sale or delisted."""
    a = _a(spark, root).select(
        F.lit("a").alias("feed"), "status", F.lit(None).cast("string").alias("source_status")
    )
    b = _b(spark, root).select(F.lit("b").alias("feed"), "status", "source_status")
    pairs = a.unionByName(b).where(F.col("status").isNotNull()).distinct()
    return pairs.withColumn(
        "mapped_status",
        F.when(F.col("feed") == "a", st.map_status_a(F.col("status"))).otherwise(
            st.map_status_b(F.col("status"), F.col("source_status"))
        ),
    )


MAP_LISTING_STATUS_SQL = f"""
WITH r AS (
  SELECT DISTINCT 'a' AS feed, status, CAST(NULL AS VARCHAR) AS source_status FROM status_events WHERE status IS NOT NULL
  UNION SELECT DISTINCT 'b', status, source_status FROM listing_snapshots WHERE status IS NOT NULL
)
SELECT feed, status, source_status, CASE
  WHEN feed = 'a' THEN CASE WHEN status IN ({_sql_list(st.FEED_A_DELISTED)}) THEN 'delisted'
                            WHEN status = 'Contingent' THEN 'active'
                            WHEN status IN ('Active', 'Pending', 'Sale') THEN lower(status) END
  WHEN lower(status) = 'active' THEN 'active'
  WHEN lower(status) IN ('active under contract', 'pending') THEN 'pending'
  WHEN lower(status) IN ({_sql_list(st.FEED_B_DELISTED)}) THEN 'delisted'
  WHEN lower(status) = 'closed' AND lower(source_status) = 'sold' THEN 'sale'
  WHEN lower(status) = 'closed' AND source_status IS NOT NULL THEN 'delisted'
  WHEN lower(status) = 'other' AND lower(source_status) IN ({_sql_list(st.FEED_B_OTHER_DELISTED)}) THEN 'delisted'
  WHEN lower(status) = 'other' AND lower(source_status) = 'contingent' THEN 'active'
  END AS mapped_status
FROM r
"""


def classify_property_type(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's home as Multi Unit or Single Family."""
    a = _a(spark, root).select(F.lit("a").alias("feed"), "property_type", st.has_unit(F.col("unit")).alias("has_unit"))
    b = _b(spark, root).select(F.lit("b").alias("feed"), "property_type", st.has_unit(F.col("unit")).alias("has_unit"))
    rows = a.unionByName(b).distinct()
    no_unit = F.lit(None).cast("string")
    return rows.withColumn(
        "property_class",
        F.when(F.col("has_unit"), F.lit("Multi Unit"))
        .when(F.col("feed") == "a", st.property_class_a(F.col("property_type"), no_unit))
        .otherwise(st.property_class_b(F.col("property_type"), no_unit)),
    )


CLASSIFY_PROPERTY_TYPE_SQL = f"""
WITH r AS (
  SELECT DISTINCT 'a' AS feed, property_type, coalesce(trim(unit) <> '', false) AS has_unit FROM status_events
  UNION SELECT DISTINCT 'b', property_type, coalesce(trim(unit) <> '', false) FROM listing_snapshots
)
SELECT feed, property_type, has_unit, CASE
  WHEN has_unit THEN 'Multi Unit'
  WHEN feed = 'a' AND property_type IN ({_sql_list(st.MULTI_UNIT_TYPES)}) THEN 'Multi Unit'
  WHEN feed = 'b' AND (contains(lower(property_type), 'attached') OR contains(lower(property_type), 'plex')
       OR starts_with(lower(property_type), 'condo') OR starts_with(lower(property_type), 'townho')
       OR starts_with(lower(property_type), 'multi')) THEN 'Multi Unit'
  ELSE 'Single Family' END AS property_class
FROM r
"""


# --------------------------------------------------------------- attributes

def null_out_of_range_prices(spark: SparkSession, root: str) -> DataFrame:
    """Feed A prices outside 50,000..99,999,999 blanked, rows kept."""
    return _a(spark, root).select("list_id", "event_ts", "price", tx.valid_price(F.col("price")).alias("price_clean"))


NULL_OUT_OF_RANGE_PRICES_SQL = """
SELECT list_id, event_ts, price, CASE WHEN price BETWEEN 50000 AND 99999999 THEN price END AS price_clean
FROM status_events
"""


def snapshot_list_id():
    """Feed B listing key: board id (or '_'), board name and listing id, space separated."""
    return F.concat(
        F.coalesce(F.col("source_id"), F.lit("_")), F.lit(" "), F.col("source_name"), F.lit(" "),
        F.col("source_listing_id"),
    )


def derive_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Listing key of feed B snapshots from the board and its listing id."""
    return _b(spark, root).select(snapshot_list_id().alias("list_id"), "status_ts", "status")


DERIVE_SNAPSHOT_KEYS_SQL = """
SELECT coalesce(source_id, '_') || ' ' || source_name || ' ' || source_listing_id AS list_id, status_ts, status
FROM listing_snapshots
"""


def half_baths_b():
    return (
        F.coalesce(F.col("baths_half"), F.lit(0)) + F.coalesce(F.col("baths_three_quarter"), F.lit(0))
        + F.coalesce(F.col("baths_quarter"), F.lit(0))
    )


def fill_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates from the fallback geocode (feed A) and half baths from partial baths (feed B)."""
    a = _a(spark, root).select(
        F.lit("a").alias("feed"), "list_id", "event_ts",
        F.coalesce("latitude", "fallback_latitude").alias("latitude"),
        F.coalesce("longitude", "fallback_longitude").alias("longitude"),
        F.lit(None).cast("int").alias("half_baths"),
    )
    b = _b(spark, root).select(
        F.lit("b").alias("feed"), F.col("source_listing_id").alias("list_id"), F.col("status_ts").alias("event_ts"),
        "latitude", "longitude", half_baths_b().alias("half_baths"),
    )
    return a.unionByName(b)


FILL_ATTRIBUTES_SQL = """
SELECT 'a' AS feed, list_id, event_ts, coalesce(latitude, fallback_latitude) AS latitude,
  coalesce(longitude, fallback_longitude) AS longitude, CAST(NULL AS INTEGER) AS half_baths
FROM status_events
UNION ALL
SELECT 'b', source_listing_id, status_ts, latitude, longitude,
  coalesce(baths_half, 0) + coalesce(baths_three_quarter, 0) + coalesce(baths_quarter, 0)
FROM listing_snapshots
"""


def event_price_b(status: str = "status"):
    """Price an event of feed B carries: sale price first on sales, list price first otherwise."""
    chosen = F.when(
        F.col(status) == "sale", F.coalesce("sale_price", "list_price", "original_price")
    ).otherwise(F.coalesce("list_price", "original_price", "sale_price"))
    return F.when(chosen.between(50_000, 99_999_999), F.round(chosen).cast("int"))


def event_price(spark: SparkSession, root: str) -> DataFrame:
    """The price each feed B snapshot carries, by its mapped status."""
    b = _b(spark, root).withColumn("mapped", st.map_status_b(F.col("status"), F.col("source_status")))
    return b.select("source_listing_id", "status_ts", F.col("mapped").alias("status"), event_price_b("mapped").alias("price"))


EVENT_PRICE_SQL = f"""
WITH m AS (
  SELECT *, CASE
    WHEN lower(status) = 'active' THEN 'active'
    WHEN lower(status) IN ('active under contract', 'pending') THEN 'pending'
    WHEN lower(status) IN ({_sql_list(st.FEED_B_DELISTED)}) THEN 'delisted'
    WHEN lower(status) = 'closed' AND lower(source_status) = 'sold' THEN 'sale'
    WHEN lower(status) = 'closed' AND source_status IS NOT NULL THEN 'delisted'
    WHEN lower(status) = 'other' AND lower(source_status) IN ({_sql_list(st.FEED_B_OTHER_DELISTED)}) THEN 'delisted'
    WHEN lower(status) = 'other' AND lower(source_status) = 'contingent' THEN 'active' END AS mapped
  FROM listing_snapshots
),
p AS (
  SELECT source_listing_id, status_ts, mapped, CASE WHEN mapped = 'sale'
    THEN coalesce(sale_price, list_price, original_price) ELSE coalesce(list_price, original_price, sale_price) END AS c
  FROM m
)
SELECT source_listing_id, status_ts, mapped AS status,
  CASE WHEN c BETWEEN 50000 AND 99999999 THEN CAST(round(c) AS INTEGER) END AS price
FROM p
"""


def price_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Price per square foot and sale-to-ask ratio of feed B sales, latest snapshot per sale."""
    key = ["source_id", "source_listing_id", "sale_date"]
    w = Window.partitionBy(*key).orderBy(
        F.col("status_ts").desc(), F.col("sale_price").desc(), F.col("list_price").desc_nulls_last(),
        F.col("sqft").desc_nulls_last(),
    )
    latest = (
        _b(spark, root).where(F.col("sale_date").isNotNull() & F.col("sale_price").isNotNull())
        .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    )
    ratio = F.try_divide(F.col("sale_price"), F.col("list_price"))
    return latest.select(
        *key,
        F.when((F.col("sale_price") > 0) & (F.col("sqft") > 0), F.floor(F.col("sale_price") / F.col("sqft")).cast("int"))
        .alias("price_per_sqft"),
        F.when((F.col("list_price") > 0) & ratio.between(0.5, 2.0), ratio).alias("sale_to_ask"),
    )


PRICE_RATIOS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, source_listing_id, sale_date
    ORDER BY status_ts DESC, sale_price DESC, list_price DESC NULLS LAST, sqft DESC NULLS LAST) AS rn
  FROM listing_snapshots WHERE sale_date IS NOT NULL AND sale_price IS NOT NULL
)
SELECT source_id, source_listing_id, sale_date,
  CASE WHEN sale_price > 0 AND sqft > 0 THEN CAST(floor(sale_price / sqft) AS INTEGER) END AS price_per_sqft,
  CASE WHEN list_price > 0 AND sale_price / list_price BETWEEN 0.5 AND 2 THEN sale_price / list_price END AS sale_to_ask
FROM r WHERE rn = 1
"""


# --------------------------------------------------------------- row filters

def valid_events(raw: DataFrame) -> DataFrame:
    """Live, residential feed A rows with a usable street address."""
    return raw.where(
        ~F.col("deleted")
        & F.col("property_type").isin(st.RESIDENTIAL_TYPES)
        & F.col("street_number").isNotNull() & F.col("street_name").isNotNull() & F.col("zip").isNotNull()
        & (tx.clean_street_number(F.col("street_number")) != "")
    )


def valid_status_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed A rows that are live, residential and carry a usable street address."""
    return valid_events(_a(spark, root))


VALID_STATUS_EVENTS_SQL = f"""
SELECT * FROM status_events
WHERE NOT deleted AND property_type IN ({_sql_list(st.RESIDENTIAL_TYPES)})
  AND street_number IS NOT NULL AND street_name IS NOT NULL AND zip IS NOT NULL
  AND regexp_replace(regexp_replace(street_number, '[^0-9]', '', 'g'), '^0+', '') <> ''
"""


def usable_snapshot_address():
    """Predicate: a feed B row whose street address can be matched."""
    num = F.col("street_number")
    name = F.col("street_name")
    return (
        num.isNotNull() & num.rlike("^[0-9]") & ~num.rlike("^0+$")
        & name.isNotNull() & ~F.lower(name).contains("confidential")
        & ~F.regexp_replace(F.lower(name), "[^a-z0-9]", "").contains("pobox")
        & F.coalesce(~F.lower(F.col("address")).contains("unknown"), F.lit(True))
        & tx.zip5_feed_b(F.col("zip")).isNotNull()
    )


def valid_snapshots(raw: DataFrame) -> DataFrame:
    return raw.where(usable_snapshot_address())


def valid_listing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Feed B rows whose street address is usable."""
    return valid_snapshots(_b(spark, root)).select(
        "source_id", "source_listing_id", "status_ts", "street_number", "street_name", "zip", "status"
    )


VALID_LISTING_SNAPSHOTS_SQL = """
SELECT source_id, source_listing_id, status_ts, street_number, street_name, zip, status
FROM listing_snapshots
WHERE street_number IS NOT NULL AND regexp_matches(street_number, '^[0-9]') AND NOT regexp_matches(street_number, '^0+$')
  AND street_name IS NOT NULL AND NOT contains(lower(street_name), 'confidential')
  AND NOT contains(regexp_replace(lower(street_name), '[^a-z0-9]', '', 'g'), 'pobox')
  AND (address IS NULL OR NOT contains(lower(address), 'unknown'))
  AND zip IS NOT NULL AND regexp_matches(zip, '^[0-9-]*$')
"""


# ----------------------------------------------------------------- units

def extract_unit_from_address(address, unit, street_number, street_name, parts):
    """Unit of a feed A row: the unit column, else found among the words of the free-text address.

    Only the street part of the address counts (before the first comma). The unit is the word after the last
    ``#``, else after the last word ``unit``; else, when the address holds the street name and number, the last
    word if it starts with a digit, is a single letter or starts letter-digit. A last word equal to another
    address part or to n, s, e or w is rejected.
    """
    street = F.regexp_replace(F.lower(F.substring_index(address, ",", 1)), "#", " # ")
    words = F.transform(F.split(street, r"\s+"), lambda word: F.regexp_replace(word, "[^0-9a-z#]", ""))
    backwards = F.reverse(F.filter(words, lambda word: word != ""))

    def found_in(words):
        def after(marker: str):
            return F.get(words, (F.array_position(words, marker) - 2).cast("int"))

        last = F.get(words, 0)
        shaped = last.rlike("^[0-9]") | last.rlike("^[a-z]$") | last.rlike("^[a-z][0-9]")
        rejected = last.isin("n", "s", "e", "w")
        for part in parts:
            rejected = rejected | F.coalesce(last == F.lower(part), F.lit(False))
        return F.coalesce(after("#"), after("unit"), F.when(holds_street & shaped & ~rejected, last))

    holds_street = F.contains(F.lower(address), F.lower(street_name)) & F.contains(address, street_number)
    explicit = F.nullif(F.trim(unit), F.lit(""))
    return F.coalesce(explicit, F.transform(F.array(backwards), found_in)[0])


def extract_unit(spark: SparkSession, root: str) -> DataFrame:
    """Units of feed A rows, taken from the free-text address when the unit column is empty."""
    parts = ["street_number", "street_name", "dir_prefix", "street_suffix", "dir_suffix"]
    rows = _a(spark, root).select("address", "unit", *parts).distinct()
    return rows.withColumn(
        "unit_found",
        extract_unit_from_address(
            F.col("address"), F.col("unit"), F.col("street_number"), F.col("street_name"), [F.col(p) for p in parts]
        ),
    ).withColumn("unit_clean", tx.clean_unit(F.col("unit_found")))


# ------------------------------------------------------------- union

def union_feed_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events of both feeds under one schema; absent columns are typed NULLs."""
    a = _a(spark, root).where(~F.col("deleted")).select(
        F.lit("a").alias("feed"), "list_id", "property_id", F.to_date("event_ts").alias("event_date"),
        "status", "price",
    )
    b = _b(spark, root).select(
        F.lit("b").alias("feed"), F.col("source_listing_id").alias("list_id"),
        F.to_date("status_ts").alias("event_date"), "status",
        F.expr("try_cast(round(list_price) AS INT)").alias("price"),
    )
    return a.unionByName(b, allowMissingColumns=True).select(
        "feed", "list_id", "property_id", "event_date", "status", "price"
    ).distinct()


UNION_FEED_EVENTS_SQL = """
SELECT DISTINCT 'a' AS feed, list_id, property_id, CAST(event_ts AS DATE) AS event_date, status, price
FROM status_events WHERE NOT deleted
UNION
SELECT DISTINCT 'b', source_listing_id, CAST(NULL AS VARCHAR), CAST(status_ts AS DATE), status,
  TRY_CAST(round(list_price) AS INTEGER)
FROM listing_snapshots
"""
