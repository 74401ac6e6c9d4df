"""Jobs over the keyed trip-event log: decoding with quarantine, compaction, replay, lag,
partition balance, the producer's encoding, and watermark reports on one-minute windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.operators import relational as R
from tidepool.plans.trips import valid_city_trips
from tidepool.session import work_dir
from tidepool.sources.tables import Tables

# Event-time watermark delay of the window jobs, in seconds.
WATERMARK_DELAY_SECONDS = 5
# Arrival order of the log: append time, then partition, then offset.
ARRIVAL_ORDER = ("log_time", "topic_partition", "log_offset")
# Replay and commit point used by the replay and lag reports.
REPLAY_FROM = "2024-01-31 00:00:00"


def decoded_feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return L.decode_events(Tables(spark, root).trip_feed)


def decode_keyed_events(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed events of every valid record; invalid ones go to the quarantine folder."""
    valid, bad = decoded_feed(spark, root)
    bad.write.parquet(quarantine or work_dir(spark, "feed_quarantine"))
    return valid.select("topic_partition", "log_offset", "msg_key", "trip_id", "city", "fare", "event_ts")


DECODE_KEYED_EVENTS_SQL = """
SELECT topic_partition, log_offset, msg_key, msg_value->>'$.trip_id' AS trip_id, msg_value->>'$.city' AS city,
       CAST(msg_value->'$.fare' AS DOUBLE) AS fare,
       try_strptime(msg_value->>'$.event_ts', '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE 'UTC' AS event_ts
FROM trip_feed
WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
  AND json_type(msg_value, '$.fare') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
  AND try_strptime(msg_value->>'$.event_ts', '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def latest_feed_value_per_trip(spark: SparkSession, root: str) -> DataFrame:
    """The last valid event per trip id in the feed, by append time, then offset, then partition."""
    valid, _ = decoded_feed(spark, root)
    latest = R.latest_per_key(valid, "trip_id", ["log_time", "log_offset", "topic_partition"],
                              ["city", "fare", "event_ts", "log_offset"])
    return latest.select("trip_id", "city", "fare", "event_ts", "log_offset")


LATEST_FEED_VALUE_PER_TRIP_SQL = f"""
WITH v AS ({DECODE_KEYED_EVENTS_SQL.replace("SELECT topic_partition,", "SELECT log_time, topic_partition,")})
SELECT trip_id, city, fare, event_ts, log_offset FROM v
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY log_time DESC, log_offset DESC, topic_partition DESC) = 1
"""


def compact_feed_log(spark: SparkSession, root: str) -> DataFrame:
    """The newest record per message key; values are kept unparsed."""
    out = L.compact_log(Tables(spark, root).trip_feed)
    return out.select("msg_key", "topic_partition", "log_offset", "msg_value", "log_time")


COMPACT_FEED_LOG_SQL = """
SELECT msg_key, topic_partition, log_offset, msg_value, log_time FROM trip_feed
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY log_time DESC, log_offset DESC, topic_partition DESC) = 1
"""


def replay_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Start offsets per partition: the first record appended at or after the replay point."""
    return L.start_offsets_at(Tables(spark, root).trip_feed, R.utc(REPLAY_FROM))


def replay_from_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Reprocess the feed from per-partition start offsets, without the producer."""
    log = Tables(spark, root).trip_feed
    return L.replay_from(log, replay_offsets(spark, root))


REPLAY_FROM_OFFSETS_SQL = """
WITH s AS (SELECT topic_partition, min(log_offset) AS so FROM trip_feed
           WHERE log_time >= TIMESTAMPTZ '2024-01-31 00:00:00+00' GROUP BY 1)
SELECT f.topic_partition, f.log_offset, f.msg_key, f.msg_value, f.log_time
FROM trip_feed f LEFT JOIN s USING (topic_partition)
WHERE s.so IS NULL OR f.log_offset >= s.so
"""


def feed_partition_balance(spark: SparkSession, root: str) -> DataFrame:
    """Records per log partition and the fullest partition's ratio to the median."""
    return R.partition_balance(Tables(spark, root).trip_feed.select("topic_partition"), "topic_partition")


PARTITION_BALANCE_SQL = """
WITH c AS (SELECT topic_partition, count(*) AS records FROM trip_feed GROUP BY 1)
SELECT topic_partition, records, (SELECT max(records) / median(records) FROM c) AS max_over_median FROM c
"""


def encode_keyed_events(spark: SparkSession, root: str, start: str = "2024-01-15 08:00:00",
                        end: str = "2024-01-15 09:00:00", target: str | None = None) -> DataFrame:
    """One hour of valid trips as ``key:json`` lines in pickup order, written as text."""
    trips = R.filter_time_range(valid_city_trips(spark, root), "tpep_pickup_datetime",
                                R.ntz(start), R.ntz(end))
    fields = {"city": F.col("city"), "fare": F.round("total_amount", 2),
              "event_ts": F.date_format("tpep_pickup_datetime", "yyyy-MM-dd HH:mm:ss")}
    lines = L.encode_events(trips.select("trip_id", "tpep_pickup_datetime", "city", "total_amount"),
                            ["tpep_pickup_datetime", "trip_id"], fields)
    lines.orderBy("n").select("line").write.text(target or work_dir(spark, "feed_lines"))
    return lines


ENCODE_KEYED_EVENTS_SQL = """
WITH k AS (SELECT t.*, z.borough AS city,
             row_number() OVER (ORDER BY t.tpep_pickup_datetime, t.trip_id) AS n
           FROM trip_records t JOIN taxi_zones z ON t.pulocationid = z.zone_id
           WHERE t.total_amount BETWEEN 0 AND 500 AND z.borough NOT IN ('Unknown', 'N/A')
             AND t.tpep_pickup_datetime >= TIMESTAMP '2024-01-15 08:00:00'
             AND t.tpep_pickup_datetime < TIMESTAMP '2024-01-15 09:00:00')
SELECT n, 'trip-' || lpad(CAST(n AS VARCHAR), CAST(greatest(6, length(CAST(n AS VARCHAR))) AS INT), '0') || ':' ||
          to_json({'trip_id': 'trip-' || lpad(CAST(n AS VARCHAR), CAST(greatest(6, length(CAST(n AS VARCHAR))) AS INT), '0'), 'city': city,
                   'fare': round(total_amount, 2),
                   'event_ts': strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')}) AS line
FROM k
"""


def _windowed(valid: DataFrame) -> DataFrame:
    start, end = L.minute_window("event_ts")
    return valid.withColumn("window_start", start).withColumn("window_end", end)


def window_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Every one-minute city window with its totals, the final watermark and open/closed status."""
    valid, _ = decoded_feed(spark, root)
    mark = valid.agg(F.max("event_ts") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                            F.lit(WATERMARK_DELAY_SECONDS))).scalar()
    totals = (_windowed(valid).groupBy("window_start", "window_end", "city")
              .agg(F.sum("fare").alias("total_fare"), F.count(F.lit(1)).alias("trips")))
    return totals.select("window_start", "window_end", "city", "total_fare", "trips",
                         mark.alias("watermark"),
                         F.when(F.col("window_end") <= mark, F.lit("closed")).otherwise(F.lit("open"))
                         .alias("status"))


def arrival_marked_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events with their window and the watermark they saw on arrival."""
    valid, _ = decoded_feed(spark, root)
    marked = L.arrival_watermark(valid, ARRIVAL_ORDER, "event_ts", WATERMARK_DELAY_SECONDS)
    return _windowed(marked)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events the one-minute windows dropped: their window had closed when they arrived."""
    marked = arrival_marked_events(spark, root)
    return (marked.where(F.col("window_end") <= F.col("watermark"))
            .select("topic_partition", "log_offset", "msg_key", "city", "fare", "event_ts",
                    "window_end", "watermark"))


def closed_window_totals(spark: SparkSession, root: str, allowed_lateness_minutes: int = 0) -> DataFrame:
    """Batch statement of the windowed stream's final output.

    Records later than the allowed lateness are dropped; windows ending at or before the
    final watermark are emitted with the totals of their accepted records.
    """
    marked = arrival_marked_events(spark, root)
    lateness = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(allowed_lateness_minutes), F.lit(0))
    kept = marked.where(~F.coalesce(F.col("window_end") <= F.col("watermark") - lateness, F.lit(False)))
    final = marked.agg(F.max("event_ts") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                              F.lit(WATERMARK_DELAY_SECONDS))).scalar()
    return (kept.where(F.col("window_end") <= final)
            .groupBy("window_start", "window_end", "city")
            .agg(F.sum("fare").alias("total_fare"), F.count(F.lit(1)).alias("trips")))


def reconcile_stream(spark: SparkSession, root: str, totals: DataFrame) -> DataFrame:
    """A stream's city totals against a recount of its feed, per event date, each gap explained.

    ``totals`` is what the one-minute windows emitted.  The recount takes repeated sends (equal key and value)
    once.  Records that the stream lacks were late or are in windows still open; those it has in excess are
    repeated sends: ``stream_trips + late_trips + open_trips = batch_trips + repeated_trips``.  A row that breaks
    this sum points at windows the stream lost or emitted twice.
    """
    # The value itself tells repeated sends apart; decoding drops it, so it goes along under another name.
    valid, _ = L.decode_events(Tables(spark, root).trip_feed.withColumn("sent", F.col("msg_value")))
    marked = _windowed(L.arrival_watermark(valid, ARRIVAL_ORDER, "event_ts", WATERMARK_DELAY_SECONDS))
    final = marked.agg(F.max("event_ts") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(WATERMARK_DELAY_SECONDS))).scalar()
    late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    day = F.to_date("event_ts").alias("event_date")
    sends = marked.groupBy(day, "city", "msg_key", "sent").agg(
        F.first("fare").alias("fare"), F.count(F.lit(1)).alias("sends"), F.count_if(late).alias("late"),
        F.count_if(~late & (F.col("window_end") > final)).alias("open"))
    batch = sends.groupBy("event_date", "city").agg(
        F.count(F.lit(1)).alias("batch_trips"), F.sum("fare").alias("batch_fare"), F.sum("late").alias("late_trips"),
        F.sum("open").alias("open_trips"), F.sum(F.col("sends") - 1).alias("repeated_trips"))
    stream = totals.groupBy(F.to_date("window_start").alias("stream_date"), F.col("city").alias("stream_city")).agg(
        F.sum("trips").alias("stream_trips"), F.sum("total_fare").alias("stream_fare"))
    both = batch.join(stream, (F.col("event_date") == F.col("stream_date")) & F.col("city").eqNullSafe(F.col("stream_city")), "full_outer")
    counts = ("batch_trips", "batch_fare", "stream_trips", "stream_fare", "late_trips", "open_trips", "repeated_trips")
    return both.select(F.coalesce("event_date", "stream_date").alias("event_date"), F.coalesce("city", "stream_city").alias("city"),
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


_VALID_WITH_ARRIVAL = DECODE_KEYED_EVENTS_SQL.replace("SELECT topic_partition,", "SELECT log_time, topic_partition,")

WINDOW_COMPLETENESS_SQL = f"""
WITH v AS ({_VALID_WITH_ARRIVAL}),
m AS (SELECT max(event_ts) - INTERVAL 5 SECOND AS wm FROM v),
w AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, city, fare FROM v)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, city, sum(fare) AS total_fare,
       count(*) AS trips, (SELECT wm FROM m) AS watermark,
       CASE WHEN window_start + INTERVAL 1 MINUTE <= (SELECT wm FROM m) THEN 'closed' ELSE 'open' END AS status
FROM w GROUP BY window_start, city
"""

_MARKED_SQL = f"""
WITH v AS ({_VALID_WITH_ARRIVAL}),
mk AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
         time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 1 MINUTE AS window_end,
         max(event_ts) OVER (ORDER BY log_time, topic_partition, log_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
       FROM v)
"""

LATE_EVENT_REPORT_SQL = _MARKED_SQL + """
SELECT topic_partition, log_offset, msg_key, city, fare, event_ts, window_end, watermark
FROM mk WHERE window_end <= watermark
"""


def _closed_totals_sql(lateness_minutes: int) -> str:
    return _MARKED_SQL + f"""
SELECT window_start, window_end, city, sum(fare) AS total_fare, count(*) AS trips
FROM mk
WHERE NOT coalesce(window_end <= watermark - INTERVAL {lateness_minutes} MINUTE, false)
  AND window_end <= (SELECT max(event_ts) - INTERVAL 5 SECOND FROM v)
GROUP BY window_start, window_end, city
"""


CITY_FARE_WINDOWS_SQL = _closed_totals_sql(0)
WINDOW_CORRECTIONS_SQL = _closed_totals_sql(10)

STREAM_BATCH_RECONCILE_SQL = _MARKED_SQL.replace(
    "SELECT log_time, topic_partition,", "SELECT log_time, msg_value, topic_partition,", 1) + """,
flags AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, city, fare, coalesce(window_end <= watermark, false) AS late,
            window_end > (SELECT max(event_ts) - INTERVAL 5 SECOND FROM v) AS still_open,
            row_number() OVER (PARTITION BY msg_key, msg_value) AS nth FROM mk)
SELECT event_date, city, count(*) FILTER (nth = 1) AS batch_trips, coalesce(sum(fare) FILTER (nth = 1), 0) AS batch_fare,
       count(*) FILTER (NOT late AND NOT still_open) AS stream_trips, coalesce(sum(fare) FILTER (NOT late AND NOT still_open), 0) AS stream_fare,
       count(*) FILTER (late) AS late_trips, count(*) FILTER (NOT late AND still_open) AS open_trips,
       count(*) FILTER (nth > 1) AS repeated_trips
FROM flags GROUP BY event_date, city
"""

FEED_TO_LAKE_SQL = f"""
WITH v AS ({DECODE_KEYED_EVENTS_SQL.replace("SELECT topic_partition,", "SELECT log_time, msg_value, topic_partition,")})
SELECT topic_partition, log_offset, msg_key, city, fare, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date FROM v
QUALIFY row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY log_time, topic_partition, log_offset) = 1
"""
