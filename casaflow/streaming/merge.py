"""Incremental upsert of newly received feed A rows into a stored event table.

The stored table holds one row per key ``(list_id, property_id, event_date,
status)``: the key's winning row so far, including deleted winners, which
act as tombstones. A batch of newly received rows is merged by taking, per
key, the winner among the stored row and the batch rows: the latest
``received_ts``; ties go to a live row, then the larger price (NULL
lowest), then the later ``event_ts``. The winner is one ``max`` over a
struct, so the merge is a single hash aggregation with map-side partial
aggregation, not a sort per key.

The table is partitioned by event month, and a batch rewrites only the
months it touches into a new version folder; a manifest maps every month to
its current folder. Each manifest is recorded in a merge log only after the
write completes, with the number and a fingerprint of the batch's rows. A
rerun continues from the last recorded manifest and skips a batch only when
its rows are those already merged; rows that came since are merged into what
is stored, so any number of runs gives the result of one. Nothing is deleted.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.session import checkpoint_dir
from casaflow.sources.tables import read_table

KEY = ["list_id", "property_id", "event_date", "status"]
OUTPUT = [*KEY, "price", "received_ts"]
MODULUS = (1 << 61) - 1


def keyed_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        "list_id", "property_id", F.to_date("event_ts").alias("event_date"), "status",
        "price", "received_ts", "deleted", "event_ts",
    )


def winners(rows: DataFrame) -> DataFrame:
    """One row per key: latest arrival, then live over deleted, larger price, later event time."""
    best = F.max(F.struct(
        F.col("received_ts").alias("received_ts"),
        (~F.col("deleted")).alias("live"),
        F.col("price").alias("price"),
        F.col("event_ts").alias("event_ts"),
    )).alias("w")
    return rows.groupBy(*KEY).agg(best).select(
        *KEY, F.col("w.price").alias("price"), F.col("w.received_ts").alias("received_ts"),
        (~F.col("w.live")).alias("deleted"), F.col("w.event_ts").alias("event_ts"),
    )


def batch_of(received: str, months: int) -> F.Column:
    """Batch number of an arrival: consecutive periods of ``months`` months of ``received_ts``."""
    c = F.col(received)
    return F.floor((F.year(c) * 12 + F.month(c) - 1) / months).cast("long")


def _month_start(months: int) -> F.Column:
    """The start of a month counted from year 0, as a constant that the scan can compare with."""
    return F.lit(f"{months // 12:04d}-{months % 12 + 1:02d}-01").cast("timestamp_ntz")


STORED_SCHEMA = ("list_id string, property_id string, event_date date, status string, price int, "
                 "received_ts timestamp_ntz, deleted boolean, event_ts timestamp_ntz")


def _read_partitions(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    if not paths:
        return None
    return spark.read.schema(STORED_SCHEMA).parquet(*paths)


def incremental_merge(spark: SparkSession, raw: DataFrame, out: str, batch_months: int = 12) -> DataFrame:
    """Merges ``raw`` feed A rows batch by batch (by arrival period) into the table under ``out``.

    The stored table is partitioned by event month. A batch rewrites only the
    months its rows fall in: their stored rows and the batch rows go through
    ``winners``, are written to the batch's version folder, and the version's
    manifest (event month -> folder) replaces those months' entries of the
    previous manifest. The merge log records each manifest after it is
    written. Returns the live rows of the final version.
    """
    from casaflow.plans.refresh import _run_id

    month = (F.year("event_date") * 100 + F.month("event_date")).cast("int")
    rows = keyed_rows(raw).withColumn("ym", month)
    columns = [F.col(c) for c in rows.columns]
    # A sum, since equal rows would cancel each other out in an exclusive or.
    hashes = F.sum(F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(20,0)"))
    found = rows.groupBy(batch_of("received_ts", batch_months).alias("batch"), "ym").agg(
        F.count("*").alias("rows"), F.pmod(hashes, F.lit(MODULUS)).cast("long").alias("fingerprint")
    )
    parts = defaultdict(list)  # the event months that each batch touches
    for part in found.where("batch IS NOT NULL").collect():
        parts[part.batch].append(part)
    batches = [(b, sum(p.rows for p in ps), sum(p.fingerprint for p in ps) % MODULUS) for b, ps in sorted(parts.items())]
    log_path = os.path.join(out, "merge_log")
    log = sorted(spark.read.parquet(log_path).collect(), key=lambda r: r.step) if _exists(spark, log_path) else []
    merged_before = {(r.batch, r.rows, r.fingerprint) for r in log}
    manifest: dict[int, str] = {}
    if log:
        manifest = {int(r.ym): r.path for r in spark.read.parquet(log[-1].manifest).collect()}
    todo = [batch for batch in batches if batch not in merged_before]
    for step, (b, count, fingerprint) in enumerate(todo, log[-1].step + 1 if log else 0):
        since, until = (_month_start((b + i) * batch_months) for i in (0, 1))
        batch = rows.where((F.col("received_ts") >= since) & (F.col("received_ts") < until))
        months = sorted(p.ym for p in parts[b])
        stored = _read_partitions(spark, [manifest[m] for m in months if m in manifest])
        candidates = batch.drop("ym") if stored is None else stored.unionByName(batch.drop("ym"))
        version = os.path.join(out, "versions", f"batch={b}-{_run_id()}")
        # Rebalance by month: about one file per small month, large months still split across tasks.
        merged = winners(candidates).withColumn("ym", month).hint("rebalance", "ym")
        merged.write.partitionBy("ym").mode("errorifexists").parquet(version)
        for m in months:
            manifest[m] = os.path.join(version, f"ym={m}")
        manifest_path = os.path.join(version, "_manifest")
        spark.createDataFrame(sorted(manifest.items()), "ym int, path string").write.parquet(manifest_path)
        spark.createDataFrame(
            [(step, b, count, fingerprint, manifest_path)],
            "step long, batch long, rows long, fingerprint long, manifest string",
        ).write.mode("append").parquet(log_path)
    current = _read_partitions(spark, sorted(manifest.values()))
    if current is None:
        return winners(rows.drop("ym")).where(~F.col("deleted")).select(*OUTPUT).limit(0)
    return current.where(~F.col("deleted")).select(*OUTPUT)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def incremental_event_merge(spark: SparkSession, root: str, out: str | None = None, batch_months: int = 12
                            ) -> DataFrame:
    """Feed A rows upserted year by year of arrival into a stored event table; live winners returned.

    With ``out`` given, a rerun continues the merge stored there; by
    default a fresh run folder in the session's shared checkpoint folder is used.
    """
    from casaflow.plans.refresh import _run_id

    base = out or os.path.join(checkpoint_dir(spark), "event_merge", f"run_id={_run_id()}")
    return incremental_merge(spark, read_table(spark, root, "status_events"), base, batch_months)


INCREMENTAL_EVENT_MERGE_SQL = """
SELECT list_id, property_id, event_date, status, price, received_ts FROM (
  SELECT *, CAST(event_ts AS DATE) AS event_date,
    row_number() OVER (PARTITION BY list_id, property_id, CAST(event_ts AS DATE), status
                       ORDER BY received_ts DESC, deleted ASC, price DESC NULLS LAST, event_ts DESC) AS rn
  FROM status_events
) WHERE rn = 1 AND NOT deleted
"""
