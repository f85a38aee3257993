"""Report keys that wait too long for their next event, while events stream in.

Spark's state store keeps each key's events. Whenever a batch brings events of a
key, late ones included, its waits are worked out anew and written under the
batch's number, where a repeated batch replaces them. So the latest row of a key
corrects all earlier ones, and the report can be read after every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rawlake.streaming.ingest import BATCH, write_batch

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
WAITS = "key string, latest bigint, waits array<struct<since: bigint, until: bigint>>"


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), time)


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH))


def with_waits(keys: DataFrame, limit: int) -> DataFrame:
    """Waits over ``limit`` between the ``events`` of each key, and the open one after its last event.

    ``events`` are sorted pairs of at and ends. A time may come twice, last with
    ``ends`` set; the first of the two has no time to wait.
    """
    waits = F.transform("events", lambda event, place: F.struct(
        event["at"].alias("since"), F.get("events", place + 1)["at"].alias("until"), event["ends"].alias("ends")))
    over = F.filter(waits, lambda wait: ~wait["ends"] & (F.isnull(wait["until"]) | (wait["until"] - wait["since"] > limit)))
    return keys.select("key", F.element_at("events", -1)["at"].alias("latest"),
                       F.transform(over, lambda wait: F.struct(wait["since"], wait["until"])).alias("waits"))


def start_timeouts(events: DataFrame, location: str, checkpoint: str, days: int = 30) -> StreamingQuery:
    """Keep the report at ``location`` current while ``events`` (a stream of key, at and ends) comes in.

    An event is a key's distinct time; it ends the wait if any of its rows has
    ``ends``. Rows without a key or time are ignored. Events may be repeated and
    may come in any order.
    """
    limit = days * 86_400_000_000
    event = F.struct(_micros(F.col("at")).alias("at"), F.coalesce("ends", F.lit(False)).alias("ends"))
    changed = (events.where("key IS NOT NULL AND at IS NOT NULL").groupBy("key")
               .agg(F.sort_array(F.collect_set(event)).alias("events")))
    return (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(lambda batch, number: write_batch(with_waits(batch, limit), location, [], number)).start())


def current_timeouts(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    """The report as of the last batch: key, last_at and next_at (NULL while the key still waits).

    A key that still waits is reported once any key has an event more than
    ``days`` later.
    """
    latest = (spark.read.schema(f"{WAITS}, {BATCH} bigint").parquet(location).groupBy("key")
              .agg(F.max_by(F.struct("latest", "waits"), BATCH).alias("state")).select("key", "state.*"))
    now = latest.agg(F.coalesce(F.max("latest"), F.lit(0))).first()[0]
    return (latest.select("key", F.explode("waits").alias("wait"))
            .where(f"wait.until IS NOT NULL OR wait.since < {now - days * 86_400_000_000}")
            .select("key", _time(F.col("wait.since")).alias("last_at"), _time(F.col("wait.until")).alias("next_at")))
