"""Text rules for identifiers and addresses. All are JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder words that make a parcel number meaningless.
APN_PLACEHOLDERS = ["unknown", "multiple", "unavailable"]

# Street words and their abbreviations, in the order they are applied.
STREET_ABBREVIATIONS = [
    ("drive", "dr"), ("street", "st"), ("lane", "ln"), ("avenue", "ave"), ("road", "rd"),
    ("court", "ct"), ("circle", "cir"), ("boulevard", "blvd"), ("place", "pl"),
]

# The eight compass directions kept on street names.
COMPASS_POINTS = ["n", "s", "e", "w", "ne", "nw", "se", "sw"]


def clean_apn(raw: Column) -> Column:
    """Lower-case alphanumeric parcel number, or NULL when it is a placeholder."""
    a = F.regexp_replace(F.lower(raw), "[^a-z0-9]", "")
    invalid = (
        a.rlike("^[01]*$") | a.rlike("^[09]*$") | ~a.rlike("[1-9]") | (F.length(a) <= 5)
        | a.contains("not") | a.contains("acre") | a.startswith("123") | a.startswith("0123")
        | a.isin(APN_PLACEHOLDERS)
    )
    return F.when(~invalid, a)


def clean_street_number(raw: Column) -> Column:
    """Digits only, leading zeros removed; may be the empty string."""
    return F.regexp_replace(F.regexp_replace(raw, "[^0-9]", ""), "^0+", "")


def zip5_feed_a(raw: Column) -> Column:
    return F.substring(F.lower(raw), 1, 5)


def zip5_feed_b(raw: Column) -> Column:
    """Digits-and-hyphens text to a zero-padded five-character postcode, else NULL."""
    head = F.substring_index(raw, "-", 1)
    padded = F.when(F.length(head) >= 5, head).otherwise(F.lpad(head, 5, "0"))
    return F.when(raw.rlike("^[0-9-]*$"), padded)


def abbreviate_street_words(text: Column) -> Column:
    for word, short in STREET_ABBREVIATIONS:
        text = F.regexp_replace(text, rf"\b{word}\b", short)
    return text


def clean_street_name(name: Column) -> Column:
    return abbreviate_street_words(F.regexp_replace(F.lower(name), "[^a-z0-9 ]", ""))


def clean_street_suffix(suffix: Column) -> Column:
    return abbreviate_street_words(F.regexp_replace(F.lower(suffix), "[^a-z]", ""))


def clean_direction(direction: Column) -> Column:
    d = F.lower(direction)
    return F.when(d.isin(COMPASS_POINTS), d)


def clean_unit(unit: Column) -> Column:
    """Bare alphanumeric unit; a leading apt/unit word is dropped only when it is a real prefix."""
    low = F.lower(unit)
    bare = F.regexp_replace(low, "[^a-z0-9]", "")
    out = (
        F.when(low.rlike("^apt[ 0-9#]"), F.substring(bare, 4, 1 << 20))
        .when(low.rlike("^unit[ 0-9#]"), F.substring(bare, 5, 1 << 20))
        .otherwise(bare)
    )
    return F.nullif(out, F.lit(""))


def clean_city(city: Column) -> Column:
    return F.regexp_replace(F.lower(city), "[^a-z ]", "")


def clean_state_text(state: Column) -> Column:
    return F.regexp_replace(F.lower(state), "[^a-z ]", "")


def clean_county(county: Column) -> Column:
    """Letters and hyphens before the first 'county'; NULL for 'other' and 'out of' areas."""
    low = F.lower(county)
    kept = F.regexp_replace(low, "[^a-z-]", "")
    cut = F.rtrim(F.substring_index(kept, "county", 1))
    return F.when(~(low.contains("other") | low.contains("out of")), cut)


def county_key(title: Column) -> Column:
    """Matching key of a county name: lower case without county/parish words, dots, apostrophes, spaces."""
    t = F.lower(title)
    for token in [" county", " parish", ".", "'", " "]:
        t = F.replace(t, F.lit(token), F.lit(""))
    return t


def valid_price(price: Column, lo: int = 50_000, hi: int = 99_999_999) -> Column:
    """The price when it lies in ``lo..hi``, else NULL; the row is kept."""
    return F.when(price.between(lo, hi), price)
