"""Status labels and property classes of both feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed A board labels that close a listing without a sale.
FEED_A_DELISTED = ["Closed List", "Cancelled", "Withdrawn", "Expired", "Incomplete", "Deleted"]

# Feed A property types kept as residential.
RESIDENTIAL_TYPES = [
    "Condominium", "Townhome", "Duplex", "Mobile", "Row House", "General Single Family Attached",
    "General Single Family", "General Single Family Detached", "Unknown Residential",
    "General Multi Family", "General Manufactured", "Factory Built", "Triplex", "Fourplex",
]

# Feed A property types that share walls or lots (Multi Unit).
MULTI_UNIT_TYPES = [
    "Condominium", "Townhome", "Duplex", "Row House", "General Single Family Attached",
    "General Multi Family", "Triplex", "Fourplex",
]

# Feed B board status words that mean a cancelled, expired, withdrawn or deleted listing.
FEED_B_DELISTED = ["canceled", "cancelled", "deleted", "expired", "withdrawn"]
# Feed B "Other" statuses whose source status means delisted.
FEED_B_OTHER_DELISTED = ["canceled", "cancelled", "delete", "withdrawn/expired"]

STATUS_PRIORITY = {"sale": 1, "pending": 1, "active": 2, "delisted": 3}


def map_status_a(status: Column) -> Column:
    """Feed A label to active, pending, sale or delisted (exact case); other labels give NULL."""
    return (
        F.when(status.isin(FEED_A_DELISTED), F.lit("delisted"))
        .when(status == "Contingent", F.lit("active"))
        .when(status.isin("Active", "Pending", "Sale"), F.lower(status))
    )


def map_status_b(status: Column, source_status: Column) -> Column:
    """Feed B board status pair to active, pending, sale or delisted; unmapped pairs give NULL."""
    s = F.lower(status)
    src = F.lower(source_status)
    return (
        F.when(s == "active", F.lit("active"))
        .when(s.isin("active under contract", "pending"), F.lit("pending"))
        .when(s.isin(FEED_B_DELISTED), F.lit("delisted"))
        .when((s == "closed") & (src == "sold"), F.lit("sale"))
        .when((s == "closed") & src.isNotNull(), F.lit("delisted"))
        .when((s == "other") & src.isin(FEED_B_OTHER_DELISTED), F.lit("delisted"))
        .when((s == "other") & (src == "contingent"), F.lit("active"))
    )


def has_unit(unit: Column) -> Column:
    return unit.isNotNull() & (F.trim(unit) != "")


def property_class_a(property_type: Column, unit: Column) -> Column:
    return F.when(has_unit(unit) | property_type.isin(MULTI_UNIT_TYPES), F.lit("Multi Unit")).otherwise(
        F.lit("Single Family")
    )


def property_class_b(property_type: Column, unit: Column) -> Column:
    t = F.lower(property_type)
    multi = (
        t.contains("attached") | t.contains("plex") | t.startswith("condo") | t.startswith("townho")
        | t.startswith("multi")
    )
    return F.when(has_unit(unit) | F.coalesce(multi, F.lit(False)), F.lit("Multi Unit")).otherwise(
        F.lit("Single Family")
    )


def status_priority(status: Column) -> Column:
    """Same-day precedence: sale and pending 1, active 2, delisted 3."""
    return (
        F.when(status.isin("sale", "pending"), F.lit(1))
        .when(status == "active", F.lit(2))
        .when(status == "delisted", F.lit(3))
    )
