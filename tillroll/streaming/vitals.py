"""Streaming jobs over live monitor readings.

Readings arrive as Parquet files in arrival (``ingest_ts``) order; each job is a
Structured Streaming query with a checkpoint, so a stop and restart neither loses
nor repeats output.

* ``dedupe_stream`` and ``enrich_stream`` deliver every reading once: the state store
  keeps the earliest copy of each reading_id with the batches that saw it first and
  last, and a reading is delivered by the batch that is both.  A batch looks up only
  its own ids, however many were delivered before.  (Structured Streaming's own
  de-duplication keeps an arbitrary copy within a micro-batch.)
* ``downsample_stream`` aggregates 5-minute event-time windows, each reading once
  (the earliest copy).  A reading counts when it arrived at most ``lateness`` after
  its window closed; later ones are dropped and counted.  The readings of open windows
  are state of a group of patients; a timer on the arrival times closes a window,
  appends its statistics and deletes its state.  (Following the event times would let
  one monitor whose clock runs ahead close the windows of all others.)
* ``patient_state_stream`` keeps the latest valid value of every patient and metric;
  ``patient_state`` reads them beside the static profiles.

Output of a batch goes to its own ``batch_epoch`` partition, which a replay of the
batch replaces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from math import fsum

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tillroll.plans.vitals import FAULT_CODE, STAY_METRICS, is_valid
from tillroll.session import ship_package
from tillroll.sources.tables import VITAL_READINGS


def read_readings_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(VITAL_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _write_batch(rows: DataFrame, epoch: int, path: str) -> None:
    """Write one batch's rows to its own partition, which a replay of the batch replaces."""
    (rows.withColumn("batch_epoch", F.lit(epoch).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_epoch").parquet(path))


# State lies on disk, and a checkpoint holds what changed since the one before.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run(writer: DataStreamWriter, checkpoint: str, once: bool) -> StreamingQuery:
    """Start the query with its state in ``STATE_STORE``; the session keeps its own settings."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        conf.set(name, value)
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        query = (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    if once:
        query.awaitTermination()
    return query


def _deliver_once(stream: DataFrame, sink: str, transform: Callable[[DataFrame], DataFrame] = lambda first: first,
                  write: Callable[[DataFrame, int, str], None] = _write_batch) -> DataStreamWriter:
    """Writes the earliest copy of every reading_id, in the batch that brings the id first."""
    batch_time = F.current_timestamp()  # the same for all rows of a batch, also when it is replayed
    firsts = stream.withColumn("_seen", batch_time).groupBy("reading_id").agg(
        F.min_by(F.struct(*stream.columns), "ingest_ts").alias("_reading"), F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))

    def deliver(batch: DataFrame, epoch: int) -> None:
        write(transform(batch.where("_first = _last").select("_reading.*")), epoch, sink)

    return firsts.writeStream.outputMode("update").foreachBatch(deliver)


def dedupe_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
                  once: bool = True) -> StreamingQuery:
    """Deliver each reading exactly once (earliest copy) from ``source`` to ``sink``."""
    return _run(_deliver_once(read_readings_stream(spark, source, files_per_batch), sink), checkpoint, once)


def enrich_stream(spark: SparkSession, source: str, profiles: DataFrame, sink: str, checkpoint: str,
                  files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Deliver each reading once, joined to static patient features (left join: unknown patients kept)."""
    features = profiles.select("patient_id", "age", "sex", "ward", "bmi")

    def attach(first: DataFrame) -> DataFrame:
        return first.join(features, "patient_id", "left").select(
            "reading_id", "patient_id", "metric", "value", "event_ts", "age", "sex", "ward", "bmi")

    return _run(_deliver_once(read_readings_stream(spark, source, files_per_batch), sink, attach), checkpoint, once)


LATEST = "patient_id bigint, metric string, latest struct<event_ts: timestamp, reading_id: bigint, value: double>, epoch bigint"


def _keep_latest(readings: DataFrame, epoch: int, sink: str) -> None:
    """Merge a batch into the latest values and store them in one of two folders, by turns.

    A replayed batch finds the values from before it in the other folder, and so do
    readers while it writes.
    """
    now, before = (f"{sink.rstrip('/')}/{(epoch + i) % 2}" for i in (0, 1))
    latest = readings.where(is_valid(F.col("value"))).select("patient_id", "metric", F.struct("event_ts", "reading_id", "value").alias("latest"))
    if epoch:
        latest = latest.unionByName(readings.sparkSession.read.schema(LATEST).parquet(before).drop("epoch"))
    (latest.groupBy("patient_id", "metric").agg(F.max("latest").alias("latest")).withColumn("epoch", F.lit(epoch).cast("bigint"))
     .write.mode("overwrite").parquet(now))


def patient_state_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
                         once: bool = True) -> StreamingQuery:
    """Keep the latest valid reading (by event time, then reading_id) of every patient and metric in ``sink``.

    Each reading counts once, however late it arrives; an older one never replaces a newer.
    """
    return _run(_deliver_once(read_readings_stream(spark, source, files_per_batch), sink, write=_keep_latest), checkpoint, once)


def patient_state(spark: SparkSession, sink: str, profiles: DataFrame) -> DataFrame:
    """One row per patient with a valid reading: its current vital signs and its static record, if any."""
    stored = spark.read.schema(LATEST).parquet(f"{sink.rstrip('/')}/[01]")
    newest = stored.agg(F.max("epoch")).first()[0]
    current = stored.where(F.col("epoch") == F.lit(newest)).groupBy("patient_id").agg(
        *(F.max(F.when(F.col("metric") == m, F.col("latest.value"))).alias(m) for m in STAY_METRICS), F.max("latest.event_ts").alias("last_event_ts"))
    return current.join(profiles.select("patient_id", "age", "sex", "ward", "bmi", "conditions"), "patient_id", "left")


OPEN_READINGS = {"start": "bigint", "closes": "bigint", "reading_id": "bigint", "value": "double", "arrived": "bigint", "patient": "string", "metric": "string"}
WINDOW_ROWS = ("patient string, metric string, start bigint, n_readings bigint, avg_value double, min_value double, "
               "max_value double, late_readings bigint")
PATIENT_GROUPS = 128  # patients share state by groups: a call for each patient and metric costs more than its readings


def close_windows(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's readings of a group of patients to the open windows, and give the windows whose time is up.

    Times are microseconds.  Rows without a window have the number of late readings of a patient and metric.
    """
    opened = {(patient, metric, i): (*row, i, value, arrived, patient, metric)
              for *row, i, value, arrived, patient, metric in zip(*state.get, strict=True)} if state.exists else {}
    late = Counter()
    for part in () if state.hasTimedOut else parts:
        part = part.reindex(columns=list(OPEN_READINGS), fill_value="")
        for reading in zip(*(part[c].tolist() for c in part), strict=True):
            _, closes, i, _, arrived, patient, metric = reading
            if arrived > closes:
                late[patient, metric] += 1
            elif (known := opened.get((patient, metric, i))) is None or arrived < known[4]:
                opened[patient, metric, i] = reading
    clock, closed, still = state.getCurrentWatermarkMs() * 1000, defaultdict(list), []
    for reading in opened.values():
        start, closes, _, value, _, patient, metric = reading
        if closes >= clock:
            still.append(reading)
        elif value is not None and value == value and value != FAULT_CODE:  # a missing value may have become NaN
            closed[patient, metric, start].append(value)
    if still:
        state.update(tuple(map(list, zip(*still, strict=True))))
        state.setTimeoutTimestamp(min(reading[1] for reading in still) // 1000 + 1)
    elif state.exists:
        state.remove()
    rows = [(*window, len(v), fsum(v) / len(v), min(v), max(v), 0) for window, v in closed.items()]
    rows += [(*series, None, 0, None, None, None, n) for series, n in late.items()]
    if rows:
        yield pd.DataFrame(rows, columns=[column.split()[0] for column in WINDOW_ROWS.split(", ")]).astype({"start": "Int64"})


def downsample_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, every: str = "5 minutes",
                      lateness: str = "10 minutes", files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Append per-(patient, metric, window) statistics of valid readings as windows close.

    Returns the started (or, with ``once``, finished) query; ``late_readings`` gives the
    number of readings it dropped as late, which batches that had any keep in ``<sink>/_late``.
    """
    ship_package(spark)
    window, late_path = F.window("event_ts", every), f"{sink.rstrip('/')}/_late"
    readings = (
        read_readings_stream(spark, source, files_per_batch)
        .withWatermark("ingest_ts", "1 second")  # the clock: arrival times, which files bring in order
        .select(F.pmod(F.xxhash64("patient_id"), F.lit(PATIENT_GROUPS)).alias("patients"), F.col("patient_id").cast("string").alias("patient"), "metric",
                "reading_id", "value", "ingest_ts", F.coalesce(F.unix_micros("ingest_ts"), F.lit(0)).alias("arrived"), window.alias("w"))
        .select("*", F.unix_micros("w.start").alias("start"), F.unix_micros(F.col("w.end") + F.expr(f"INTERVAL {lateness}")).alias("closes")).drop("w")
    )
    opened = ", ".join(f"{name} array<{kind}>" for name, kind in OPEN_READINGS.items())
    closed = readings.groupBy("patients").applyInPandasWithState(close_windows, WINDOW_ROWS, opened, "append", "EventTimeTimeout")

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("patient_id", F.col("patient").cast("bigint")).persist()
        start = F.timestamp_micros("start")
        _write_batch(batch.where("start is not null").select(
            "patient_id", "metric", start.alias("window_start"), (start + F.expr(f"INTERVAL {every}")).alias("window_end"),
            "n_readings", "avg_value", "min_value", "max_value"), epoch, sink)
        late = batch.where("late_readings > 0")
        if not late.isEmpty():
            _write_batch(late.select("patient_id", "metric", "late_readings"), epoch, late_path)
        batch.unpersist()

    query = _run(closed.writeStream.outputMode("append").foreachBatch(write), checkpoint, once)
    query.late_path = late_path
    return query


def late_readings(query: StreamingQuery) -> int:
    """Total readings that a downsampling stream dropped as late, in all its batches and before restarts too."""
    spark = SparkSession.active()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(query.late_path)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0
    return spark.read.parquet(query.late_path).agg(F.coalesce(F.sum("late_readings"), F.lit(0))).first()[0]
