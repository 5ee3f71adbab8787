"""Declared schemas of every input table.

Scans pass these to ``spark.read.schema`` so no job depends on inference,
and a feed that drifts fails at the scan instead of deep inside a plan.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
B = T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ADDRESS_PARTS = [
    "street_number", "dir_prefix", "street_name", "street_suffix", "dir_suffix",
    "unit", "city", "state", "zip", "county",
]

STATUS_EVENTS = _struct(
    ("list_id", S), ("property_id", S), ("alt_id", S), ("apn", S), ("source_name", S),
    ("address", S), *[(p, S) for p in ADDRESS_PARTS],
    ("cbsa_id", S), ("market", S), ("property_type", S), ("status", S),
    ("county_fips", I), ("bedrooms", I), ("full_baths", I), ("half_baths", I),
    ("prior_sale_price", I), ("price", I),
    ("sqft", S), ("basement_sqft", S), ("year_built", S),
    ("latitude", D), ("longitude", D), ("fallback_latitude", D), ("fallback_longitude", D),
    ("event_ts", TS), ("prior_sale_ts", TS), ("deleted", B), ("received_ts", TS),
)

LISTING_SNAPSHOTS = _struct(
    ("source_id", S), ("source_name", S), ("source_listing_id", S), ("alt_id", S), ("apn", S),
    ("address", S), *[(p, S) for p in ADDRESS_PARTS],
    ("market", S), ("property_type", S), ("status", S), ("source_status", S),
    ("bedrooms", I), ("baths_full", I), ("baths_three_quarter", I), ("baths_half", I),
    ("baths_quarter", I), ("year_built", I),
    ("latitude", D), ("longitude", D), ("sqft", D), ("original_price", D), ("list_price", D),
    ("sale_price", D),
    ("status_ts", TS), ("pending_ts", TS), ("list_date", DT), ("sale_date", DT),
)

METRO_COUNTIES = _struct(
    ("cbsa_code", S), ("cbsa_title", S), ("county_title", S), ("state_name", S),
    ("state_fips", I), ("county_code", I), ("central_outlying", S),
)

STATE_NAMES = _struct(("state", S), ("state_name", S))

NATIONAL_INVENTORY = _struct(
    ("month_code", S), ("active_listing_count", S), ("new_listing_count", S),
    ("pending_listing_count", S), ("price_reduced_count", S), ("price_increased_count", S),
    ("median_days_on_market", S), ("median_listing_price_per_square_foot", S),
)

SENTIMENT_SHEET = _struct(
    ("row_label", S), ("unit", S), ("start_year", I), *[(f"m{i:03d}", D) for i in range(1, 85)],
)

SENTIMENT_READINGS = _struct(("date", S), ("value", D))

SURVEY_DOCS = T.StructType([
    T.StructField("date", S, True),
    T.StructField("questions", T.ArrayType(T.StructType([
        T.StructField("text", S, True),
        T.StructField("answers", T.ArrayType(T.StructType([
            T.StructField("label", S, True), T.StructField("percent", D, True),
        ]))),
    ])), True),
])

INDICATOR_REPORTS = T.StructType([
    T.StructField("report_year", I, True),
    T.StructField("report_seq", I, True),
    T.StructField("published", S, True),
    T.StructField("indicators", T.ArrayType(T.StructType([
        T.StructField("name", S, True),
        T.StructField("category", S, True),
        T.StructField("points", T.ArrayType(T.StructType([
            T.StructField("value", D, True), T.StructField("unit", S, True),
            T.StructField("forecast", B, True),
        ]))),
    ])), True),
])

ZIP_SHAPES = _struct(("zip", S), ("city", S), ("state", S), ("geometry", S))

SCHEMAS = {
    "status_events": STATUS_EVENTS,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "metro_counties": METRO_COUNTIES,
    "state_names": STATE_NAMES,
    "national_inventory": NATIONAL_INVENTORY,
    "sentiment_sheet": SENTIMENT_SHEET,
    "sentiment_readings": SENTIMENT_READINGS,
    "survey_docs": SURVEY_DOCS,
    "indicator_reports": INDICATOR_REPORTS,
    "zip_shapes": ZIP_SHAPES,
}
