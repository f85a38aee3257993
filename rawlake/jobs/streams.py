"""ERP streaming jobs: continuous ingestion of ledger and movement files,
running not-null counts, and a stream stopped and restarted midway.

Files are fed a few per micro-batch, as they would arrive one delivery at a
time; every job ends when all files present have been processed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.jobs.common import ErpData
from rawlake.plans.load import convert_lines
from rawlake.plans.sinks import read_lake
from rawlake.sources import storage
from rawlake.sources.landing import land_raw
from rawlake.streaming.ingest import BATCH, running_null_counts, start_ingest, stream_lines, write_batch
from rawlake.streaming.timeouts import current_timeouts, start_timeouts

# Micro-batches a stream job splits the files present into, to show files
# arriving a few at a time whatever the data size.
TARGET_BATCHES = 8

# Longest wait for the first batches before the restart scenario stops its stream.
STOP_WAIT_SECONDS = 600


def _files_per_batch(spark: SparkSession, location: str) -> int:
    files, _ = storage.content_summary(spark, location)
    return max(1, -(-files // TARGET_BATCHES))


def stream_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every raw ledger file as it arrives, appending converted rows."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("ledger")
    run = erp.run_folder("stream-ledger")
    lake = f"{run}/lake/ledger"
    raw = erp.raw_location("ledger")
    query = start_ingest(spark, spec, raw, lake, f"{run}/checkpoints/ledger",
                         max_files_per_trigger=_files_per_batch(spark, raw))
    query.awaitTermination()
    return read_lake(spark, lake, spec)


def stream_movement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw movement JSON files from bare year/month folders as they arrive."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("movements")
    run = erp.run_folder("stream-movements")
    lake = f"{run}/lake/movements"
    raw = erp.raw_location("movements")
    query = start_ingest(spark, spec, raw, lake, f"{run}/checkpoints/movements",
                         max_files_per_trigger=_files_per_batch(spark, raw))
    query.awaitTermination()
    return read_lake(spark, lake, spec)


def stream_partition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running NULL counts per ledger partition and non-nullable column."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("ledger")
    run = erp.run_folder("stream-checks")
    counts = f"{run}/checks/not_null"
    raw = erp.raw_location("ledger")
    query = start_ingest(spark, spec, raw, f"{run}/lake/ledger", f"{run}/checkpoints/ledger",
                         max_files_per_trigger=_files_per_batch(spark, raw),
                         null_counts_location=counts)
    query.awaitTermination()
    return running_null_counts(spark, counts, spec).select(
        *spec.partitions, "column_name", "null_count")


def stream_movement_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running NULL counts per movements partition and non-nullable column."""
    erp = ErpData(spark, data_dir)
    spec = erp.spec("movements")
    run = erp.run_folder("stream-movement-checks")
    counts = f"{run}/checks/not_null"
    raw = erp.raw_location("movements")
    query = start_ingest(spark, spec, raw, f"{run}/lake/movements", f"{run}/checkpoints/movements",
                         max_files_per_trigger=_files_per_batch(spark, raw),
                         null_counts_location=counts)
    query.awaitTermination()
    return running_null_counts(spark, counts, spec).select(
        *spec.partitions, "column_name", "null_count")


def stream_shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment's number of events and latest status, current after every batch of files.

    A batch leaves one row per shipment and event, under its own number, so a
    re-run batch replaces its rows. Reading the table folds all batches into
    the latest state, in which late and re-delivered events change nothing
    that they shouldn't.
    """
    erp = ErpData(spark, data_dir)
    spec = erp.spec("movements")
    run = erp.run_folder("stream-shipments")
    raw, events = erp.raw_location("movements"), f"{run}/events"
    latest = F.max(F.struct("at", "event_id", "status"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = convert_lines(batch, spec).where("shipment IS NOT NULL AND event_id IS NOT NULL")
        write_batch(rows.groupBy("shipment", "event_id").agg(latest.alias("latest")), events, [], batch_id)

    query = (stream_lines(spark, spec, raw, _files_per_batch(spark, raw)).writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{run}/checkpoints/events").trigger(availableNow=True).start())
    query.awaitTermination()
    kept = spark.read.schema(
        "shipment string, event_id bigint, latest struct<at: timestamp_ntz, event_id: bigint, status: string>, "
        f"{BATCH} bigint").parquet(events)
    return (kept.groupBy("shipment", "event_id").agg(F.max("latest").alias("latest"))
            .groupBy("shipment").agg(F.count(F.lit(1)).alias("n_events"), F.max("latest").alias("latest"))
            .select("shipment", "n_events", F.col("latest.at").alias("last_at"), "latest.status"))


def shipment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments that stay without a next event for over 30 days, current after every batch of files."""
    erp = ErpData(spark, data_dir)
    spec = erp.keyed_columns("movements", "shipment", "at", "status")
    raw, run = erp.raw_location("movements"), erp.run_folder("shipment-timeouts")
    ends = F.lower(F.trim("status")).isin("delivered", "returned").alias("ends")
    events = convert_lines(stream_lines(spark, spec, raw, _files_per_batch(spark, raw)), spec)
    start_timeouts(events.select(F.col("shipment").alias("key"), "at", ends), f"{run}/report",
                   f"{run}/checkpoints/timeouts").awaitTermination()
    return current_timeouts(spark, f"{run}/report").withColumnRenamed("key", "shipment")


def restart_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ledger stream after its first batches, land more files, restart.

    The restarted query resumes from its checkpoint: finished batches are not
    repeated, an interrupted batch is re-run and replaces its own output, and
    the files landed in the meantime are picked up.
    """
    erp = ErpData(spark, data_dir)
    spec = erp.spec("ledger")
    run = erp.run_folder("stream-restart")
    incoming, lake, checkpoint = f"{run}/incoming", f"{run}/lake/ledger", f"{run}/checkpoints/ledger"
    lines = erp.table("ledger_lines")
    last_year = lines.agg(F.max("year")).collect()[0][0]
    land_raw(lines.where(F.col("year") != last_year), incoming, spec.partitions)
    query = start_ingest(spark, spec, incoming, lake, checkpoint, max_files_per_trigger=1,
                         available_now=False)
    deadline = time.time() + STOP_WAIT_SECONDS
    while query.isActive and time.time() < deadline:
        progress = query.lastProgress
        # Stop once a second batch has started, or when the stream is idle
        # because everything landed so far fits in the first batch.
        if progress is not None and (progress["batchId"] >= 1 or progress["numInputRows"] == 0):
            break
        time.sleep(0.05)
    query.stop()
    land_raw(lines.where(F.col("year") == last_year), incoming, spec.partitions)
    query = start_ingest(spark, spec, incoming, lake, checkpoint,
                         max_files_per_trigger=_files_per_batch(spark, incoming))
    query.awaitTermination()
    return read_lake(spark, lake, spec)


def _streams_sql():
    from rawlake.jobs.checks import LEDGER_NOT_NULL_SQL
    from rawlake.jobs.loads import CONVERTED_LEDGER_SQL, LEDGER_FULL_RELOAD_SQL, MOVEMENTS_LAKE_SQL

    movements = ("SELECT event_id, shipment, partner, status, tags, \"at\", sent, qty, ok, year, month "
                 f"FROM ({MOVEMENTS_LAKE_SQL})")
    checks = LEDGER_NOT_NULL_SQL.replace("FROM lake_ledger", f"FROM ({CONVERTED_LEDGER_SQL})")
    movement_checks = " UNION ALL ".join(
        f"SELECT year, month, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) "
        f"AS null_count FROM ({MOVEMENTS_LAKE_SQL}) GROUP BY year, month"
        for c in ("event_id", "shipment", "status", "at"))
    return LEDGER_FULL_RELOAD_SQL, movements, checks, movement_checks


# Expected-result SQL, DuckDB dialect: what the streamed lakes and counts hold once
# every file has been processed.
(STREAMED_LEDGER_SQL, STREAMED_MOVEMENTS_SQL, STREAMED_NULL_COUNTS_SQL,
 STREAMED_MOVEMENT_NULL_COUNTS_SQL) = _streams_sql()

# Expected-result SQL: events and latest status of each shipment.
SHIPMENT_STATUS_SQL = f"""
SELECT shipment, n_events, last_at, status FROM (
  SELECT shipment, count(DISTINCT event_id) OVER (PARTITION BY shipment) AS n_events, "at" AS last_at, status,
         row_number() OVER (PARTITION BY shipment ORDER BY "at" DESC NULLS LAST, event_id DESC,
                            status DESC NULLS LAST) AS place
  FROM ({STREAMED_MOVEMENTS_SQL}) WHERE shipment IS NOT NULL AND event_id IS NOT NULL)
WHERE place = 1
"""

# Expected-result SQL: waits of over 30 days between a shipment's events, and since its last one.
SHIPMENT_TIMEOUTS_SQL = f"""
SELECT shipment, "at" AS last_at, next_at
FROM (SELECT *, lead("at") OVER (PARTITION BY shipment ORDER BY "at") AS next_at, max("at") OVER () AS now
      FROM (SELECT shipment, "at", bool_or(coalesce(lower(trim(status, ' ')) IN ('delivered', 'returned'), false)) AS ends
            FROM ({STREAMED_MOVEMENTS_SQL}) WHERE shipment IS NOT NULL AND "at" IS NOT NULL GROUP BY ALL))
WHERE NOT ends AND coalesce(next_at, now) > "at" + INTERVAL 30 DAY
"""
