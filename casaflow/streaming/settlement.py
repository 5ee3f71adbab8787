"""Monthly market sales settled against late arrivals, fed by a stream of received rows.

Feed A rows arrive hours to months after their event. A month's figures are
final 16 days after the month ends: rows received later are kept out of that
month's sales and counted as late instead.

The job has two parts. A Structured Streaming query reads the feed as a
file stream, maps statuses, tags each row with its month and whether it
arrived after the month's cut-off, drops exact repeats within the watermark
(repeats arrive together) and appends the rows to a Parquet sink with a
checkpoint, so a restarted job resumes where it stopped and writes each
file once. A batch aggregate over the sink then counts, per market and
month, the distinct sold listings received in time and the late rows. The
market of a listing depends on all of its rows, which is why it is settled
in the batch step rather than in streaming state.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow import DEFAULT_AS_OF
from casaflow.functions.status import map_status_a
from casaflow.operators.events import EVENTS_CTE, LISTING, cbsa_as_int
from casaflow.session import checkpoint_dir
from casaflow.sources.schemas import SCHEMAS
from casaflow.sources.tables import scan_feed, table_path

SETTLE_DAYS = 16


def tag_arrivals(rows: DataFrame, as_of: date = DEFAULT_AS_OF, settle_days: int = SETTLE_DAYS) -> DataFrame:
    """Live rows of the look-back window with their month and whether they arrived after its cut-off.

    A month's cut-off is the end of day ``month end + settle_days``.
    """
    live = scan_feed(rows, "event_ts", as_of).where(~F.col("deleted"))
    month_end = F.last_day(F.to_date("event_ts"))
    cutoff = F.date_add(month_end, settle_days + 1).cast("timestamp_ntz")
    return live.withColumn("report_date", month_end).withColumn("late", F.col("received_ts") >= cutoff).withColumn(
        "mapped_status", map_status_a(F.col("status"))
    )


def stream_arrivals(spark: SparkSession, source: str, sink: str, checkpoint: str, as_of: date = DEFAULT_AS_OF
                    ) -> None:
    """Runs the arrival stream over everything available now and stops; reruns resume from the checkpoint."""
    reader = spark.readStream.schema(SCHEMAS["status_events"]).option("maxFilesPerTrigger", 1)
    if os.path.isfile(source):
        # A table stored as one file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    stream = reader.parquet(source)
    # Files come in no order of arrival time, so no watermark: exact repeats are removed when sales are counted.
    query = (
        tag_arrivals(stream, as_of).writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def settled_sales(arrivals: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per market and month before ``as_of``'s month: sales received in time and late rows.

    ``arrivals`` keeps every raw column, so exact repeats are recognised as such.
    """
    last = date(as_of.year, as_of.month, 1) - timedelta(days=1)
    rows = arrivals.dropDuplicates()
    market = rows.groupBy(*LISTING).agg(F.max(cbsa_as_int()).alias("cbsa_code")).where(
        F.col("cbsa_code").isNotNull()
    )
    m = rows.where(F.col("report_date") <= F.lit(last)).join(market, LISTING)
    sold = F.when((F.col("mapped_status") == "sale") & ~F.col("late"), F.concat_ws("\u0001", *LISTING))
    return m.groupBy("cbsa_code", "report_date").agg(
        F.count_distinct(sold).alias("sales"),
        F.count_if(F.col("late")).alias("late_rows"),
    )


def late_event_settlement(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, out: str | None = None
                          ) -> DataFrame:
    """Monthly sales per market counting only rows received by the month's cut-off, fed as a stream.

    The stream's sink and checkpoint live under ``out``; a rerun with the
    same ``out`` resumes from the checkpoint. By default a fresh run folder
    in the session's shared checkpoint folder is used.
    """
    from casaflow.plans.refresh import _run_id

    base = out or os.path.join(checkpoint_dir(spark), "settlement", f"run_id={_run_id()}")
    source = table_path(root, "status_events")
    sink = os.path.join(base, "arrivals")
    stream_arrivals(spark, source, sink, os.path.join(base, "stream_checkpoint"), as_of)
    return settled_sales(spark.read.parquet(sink), as_of)


LATE_EVENT_SETTLEMENT_SQL = f"""
WITH {EVENTS_CTE},
t AS (
  SELECT *, CAST(last_day(event_date) AS DATE) AS report_date,
    received_ts >= CAST(CAST(last_day(event_date) AS DATE) + INTERVAL 17 DAY AS TIMESTAMP) AS late
  FROM ev
)
SELECT m.cbsa_code, t.report_date,
  count(DISTINCT CASE WHEN t.status = 'sale' AND NOT t.late THEN t.property_id || chr(1) || t.list_id END) AS sales,
  count(*) FILTER (WHERE t.late) AS late_rows
FROM t JOIN mkt m USING (property_id, list_id)
WHERE t.report_date <= DATE '2025-07-31'
GROUP BY ALL
"""
