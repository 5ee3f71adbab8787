"""Lookup tables: county-to-metro crosswalk, state codes and survey regions.

Lookups are small and fixed (hundreds of rows), so joins against them are
broadcast; their size does not grow with the listing feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions import text as tx
from casaflow.session import checkpoint_dir
from casaflow.sources.tables import read_stored, read_table

# Survey regions and their states (two-letter codes).
SURVEY_REGIONS = {
    "northeast": ["ME", "NH", "VT", "MA", "RI", "CT", "NY", "PA", "NJ", "DE"],
    "midwest": ["ND", "SD", "NE", "KS", "MN", "IA", "MO", "WI", "IL", "IN", "OH", "MI"],
    "south": ["KY", "WV", "MD", "DC", "VA", "TN", "NC", "SC", "GA", "FL", "AL", "MS", "LA", "AR", "OK", "TX"],
    "west": ["AK", "HI", "WA", "OR", "CA", "NV", "ID", "MT", "WY", "UT", "AZ", "NM", "CO"],
}


def crosswalk(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Clean county-to-metro lookup with county code, metro city and state parts and state code."""
    title = F.col("cbsa_title")
    county = F.col("county_title")
    for token in [" County", " Parish", ".", "'"]:
        county = F.replace(county, F.lit(token), F.lit(""))
    county = F.replace(F.lower(county), F.lit("saint "), F.lit("st "))
    codes = F.broadcast(states.select(F.col("state_name").alias("_sn"), F.col("state").alias("state_abbr")))
    return (
        raw.select(
            F.expr("try_cast(cbsa_code AS INT)").alias("cbsa_code"),
            F.substring_index(title, ",", 1).alias("cbsa_city"),
            F.expr("substr(cbsa_title, instr(cbsa_title, ',') + 1)").alias("cbsa_state"),
            (F.col("state_fips") * 1000 + F.col("county_code")).alias("county_fips"),
            county.alias("county_name"),
            F.lower("state_name").alias("state_name"),
        )
        .join(codes, F.col("state_name") == F.col("_sn"), "left")
        .drop("_sn")
    )


def build_metro_crosswalk(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean crosswalk, written as a lookup table.

    It goes to a new run folder under ``out`` (default: the shared checkpoint
    folder), earlier runs stay in place, and the written copy is returned, so
    later jobs read a stored lookup. A few hundred rows fit one file.
    """
    df = crosswalk(read_table(spark, root, "metro_counties"), read_table(spark, root, "state_names"))
    from casaflow.plans.refresh import _run_id

    path = f"{out or checkpoint_dir(spark)}/metro_crosswalk/run_id={_run_id()}"
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    return read_stored(spark, df, path)


BUILD_METRO_CROSSWALK_SQL = """
SELECT TRY_CAST(m.cbsa_code AS INTEGER) AS cbsa_code,
  split_part(m.cbsa_title, ',', 1) AS cbsa_city,
  substr(m.cbsa_title, strpos(m.cbsa_title, ',') + 1) AS cbsa_state,
  m.state_fips * 1000 + m.county_code AS county_fips,
  replace(lower(replace(replace(replace(replace(m.county_title, ' County', ''), ' Parish', ''), '.', ''), '''', '')),
          'saint ', 'st ') AS county_name,
  lower(m.state_name) AS state_name, s.state AS state_abbr
FROM metro_counties m LEFT JOIN state_names s ON s.state_name = lower(m.state_name)
"""


def market_keys(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Crosswalk keyed for matching: county code, county key, upper-case state code."""
    codes = F.broadcast(states.select(F.col("state_name").alias("_sn"), F.upper("state").alias("state_code")))
    return (
        raw.select(
            F.expr("try_cast(cbsa_code AS INT)").alias("cbsa_code"),
            (F.col("state_fips") * 1000 + F.col("county_code")).alias("county_fips"),
            tx.county_key(F.col("county_title")).alias("county_key"),
            F.lower("state_name").alias("_sn"),
        )
        .join(codes, "_sn", "left")
        .drop("_sn")
    )


def assign_markets(listings: DataFrame, keys: DataFrame) -> DataFrame:
    """Metro code per listing: by county code, else by county key and state code.

    ``listings`` holds ``list_id, county_fips, county_key, state_code``, one
    row per listing. Both lookups are broadcast (the crosswalk is fixed-size).
    """
    by_fips = F.broadcast(
        keys.groupBy("county_fips").agg(F.min("cbsa_code").alias("_by_fips"))
    )
    by_name = F.broadcast(
        keys.where(F.col("state_code").isNotNull())
        .groupBy("county_key", "state_code").agg(F.min("cbsa_code").alias("_by_name"))
    )
    return (
        listings.join(by_fips, "county_fips", "left")
        .join(by_name, ["county_key", "state_code"], "left")
        .select("list_id", F.coalesce("_by_fips", "_by_name").alias("cbsa_code"))
    )


def assign_market(spark: SparkSession, root: str) -> DataFrame:
    """Metro code of each feed A listing by county code, else by county name and state."""
    events = read_table(spark, root, "status_events")
    listings = (
        events.where(F.col("county_fips").isNotNull() | F.col("county").isNotNull())
        .groupBy("list_id")
        .agg(
            F.min("county_fips").alias("county_fips"),
            F.min(tx.county_key(F.col("county"))).alias("county_key"),
            F.min(F.upper("state")).alias("state_code"),
        )
    )
    keys = market_keys(read_table(spark, root, "metro_counties"), read_table(spark, root, "state_names"))
    return assign_markets(listings, keys)


ASSIGN_MARKET_SQL = """
WITH k AS (
  SELECT TRY_CAST(m.cbsa_code AS INTEGER) AS cbsa_code, m.state_fips * 1000 + m.county_code AS county_fips,
    replace(replace(replace(replace(replace(lower(m.county_title), ' county', ''), ' parish', ''), '.', ''), '''', ''), ' ', '') AS county_key,
    upper(s.state) AS state_code
  FROM metro_counties m LEFT JOIN state_names s ON s.state_name = lower(m.state_name)
),
l AS (
  SELECT list_id, min(county_fips) AS county_fips,
    min(replace(replace(replace(replace(replace(lower(county), ' county', ''), ' parish', ''), '.', ''), '''', ''), ' ', '')) AS county_key,
    min(upper(state)) AS state_code
  FROM status_events WHERE county_fips IS NOT NULL OR county IS NOT NULL GROUP BY ALL
)
SELECT l.list_id, coalesce(
  (SELECT min(k.cbsa_code) FROM k WHERE k.county_fips = l.county_fips),
  (SELECT min(k.cbsa_code) FROM k WHERE k.county_key = l.county_key AND k.state_code = l.state_code)) AS cbsa_code
FROM l
"""


def survey_regions(states: DataFrame) -> DataFrame:
    """Every state code with its survey region."""
    region = None
    for name, codes in SURVEY_REGIONS.items():
        cond = F.upper("state").isin(codes)
        region = F.when(cond, F.lit(name)) if region is None else region.when(cond, F.lit(name))
    return states.select(F.upper("state").alias("state"), region.alias("region"))


def state_survey_regions(spark: SparkSession, root: str) -> DataFrame:
    """Map every state code to its survey region."""
    return survey_regions(read_table(spark, root, "state_names"))


def _regions_case() -> str:
    parts = []
    for name, codes in SURVEY_REGIONS.items():
        quoted = ", ".join(f"'{c}'" for c in codes)
        parts.append(f"WHEN upper(state) IN ({quoted}) THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


STATE_SURVEY_REGIONS_SQL = f"SELECT upper(state) AS state, {_regions_case()} AS region FROM state_names"
