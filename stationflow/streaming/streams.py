"""Stream sources, runners and the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationflow import MEASURES, OUTAGE_GAP_SECONDS
from stationflow.functions import flag_value, payload_count
from stationflow.operators.sessions import gap_sessions, merge_intervals
from stationflow.plans import marts, revisions, staging
from stationflow.schemas import INPUT_TABLES, RAW_STATUS_FIELDS
from stationflow.session import run_dir, use_utc
from stationflow.sources import snapshots as snap
from stationflow.sources.listing import list_files
from stationflow.sources.tables import kept, read_back, read_or_empty
from stationflow.sources.tableset import TableSet

# ---------------------------------------------------------------------------
# Sources and runners.


#: Files are taken whatever their age: copies may keep old file times, and
#: Spark otherwise passes over files a week older than the newest one seen.
ANY_AGE = "36500d"


def status_file_stream(
    spark: SparkSession, path: str, glob: str = "*.jsonl", max_files: int | None = None
) -> DataFrame:
    """Landed JSON-lines status files as they arrive under ``path`` (any
    depth); files not matching ``glob`` are ignored.  Adds ``source_file``,
    the file's path relative to ``path``."""
    reader = (
        spark.readStream.schema(RAW_STATUS_FIELDS)
        .option("maxFileAge", ANY_AGE)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.json(path)
    return df.withColumn("source_file", snap.relative_name(F.col("_metadata.file_path"), path))


def table_stream(
    spark: SparkSession, path: str, schema, max_files: int | None = None
) -> DataFrame:
    """Parquet files of a table as they arrive under ``path`` (any depth)."""
    reader = (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def snapshot_stream(
    spark: SparkSession, path: str, glob: str = "*.json", max_files: int | None = None
) -> DataFrame:
    """Snapshot document files as they arrive: ``source_file`` and ``body``,
    one row per file that holds anything."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(snap.BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return snap.document_files(reader.load(path), path)


def run(writer: DataStreamWriter, checkpoint: str, poll: str | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint.  Without ``poll`` it processes
    everything present and returns when done; otherwise it keeps running,
    triggering every ``poll``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if poll is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=poll).start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch so that replaying the batch replaces it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch_id")
        .parquet(path)
    )


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(fn)


def _staged_rows(batch: DataFrame) -> DataFrame:
    return staging.stage_status(batch).where(
        F.col("station_id").isNotNull() & F.col("reported_at").isNotNull()
    )


# ---------------------------------------------------------------------------
# Ingest.


def load_status_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    glob: str = "*.jsonl",
    poll: str | None = None,
) -> StreamingQuery:
    """Append landed status files to the raw table at ``table``, each file
    exactly once however often the load is stopped and restarted; only
    files matching ``glob`` are read.  The file sink commits every batch in
    its log together with the checkpoint, so a restart adds no line twice."""
    stream = status_file_stream(spark, landing, glob)
    writer = stream.writeStream.format("parquet").option("path", table).outputMode("append")
    return run(writer, checkpoint, poll)


def document_readings(docs: DataFrame) -> DataFrame:
    """Readable documents' station entries as readings stamped with snapshot
    time, counts read by position from the payload (null when absent or
    swapped; rows kept either way)."""
    rows = snap.typed_entries(snap.entries(docs.where(F.col("readable")), ["source_file", "snapshot_epoch"]))
    return rows.select(
        "source_file",
        "station_id",
        F.col("snapshot_epoch").alias("last_reported"),
        "num_docks_available",
        payload_count("num_bikes_available_types", 0, "mechanical").alias("mechanical"),
        payload_count("num_bikes_available_types", 1, "ebike").alias("ebike"),
        "is_installed",
        "is_renting",
        "is_returning",
    )


def stream_snapshots(
    spark: SparkSession, src: str, out: str, checkpoint: str, poll: str | None = "10 minutes"
) -> StreamingQuery:
    """Turn arriving snapshot documents into readings at ``out/readings``
    and per-batch counts of readable and unreadable documents at
    ``out/documents``.  Empty files are unreadable ones; ``out/empty`` has
    their names, so that each counts once."""
    use_utc(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        counted = read_or_empty(spark, f"{out}/empty", "source_file string, batch_id long")
        earlier = counted.where(F.col("batch_id") < batch_id)
        nothing = list_files(spark, src, "*.json").where("size = 0").select("source_file")
        # Stored first, because the table it reads is written next.
        empty = kept(nothing.join(earlier, "source_file", "left_anti"), run_dir(spark, "empty_snapshots"))
        docs = snap.parse_documents(df).persist()
        try:
            write_batch(empty, f"{out}/empty", batch_id)
            counts = docs.agg(
                F.count_if(F.col("readable")).alias("readable"),
                (F.count_if(~F.col("readable")) + F.lit(empty.count())).alias("unreadable"),
            )
            write_batch(counts, f"{out}/documents", batch_id)
            write_batch(document_readings(docs), f"{out}/readings", batch_id)
        finally:
            docs.unpersist()

    return run(for_each_batch(snapshot_stream(spark, src), batch), checkpoint, poll)


# ---------------------------------------------------------------------------
# Aggregating streams.
#
# The state is one row of sums per station and 10-minute bucket, parted by day.
# A batch merges its readings into the days they fall on and leaves the others
# alone, so late rows count like any others and a read opens one folder a day,
# however many batches there were.


def _stream_bucket_sums(spark: SparkSession, src: str, out: str, checkpoint: str, poll: str | None) -> StreamingQuery:
    use_utc(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, out)
        if batch_id > tables.mark:  # otherwise a replay of what the tables hold
            revisions.merge_sums(tables, revisions.bucket_sums(_staged_rows(df)))
            tables.commit(mark=batch_id)

    stream = table_stream(spark, src, _raw_table_schema())
    return run(for_each_batch(stream, batch), checkpoint, poll)


def stream_bucket_average(
    spark: SparkSession, src: str, out: str, checkpoint: str, poll: str | None = None
) -> StreamingQuery:
    """Arriving raw status rows (Parquet under ``src``) to per-station 10-minute
    sums and counts, which ``read_bucket_average`` turns into means.  ``out`` and
    ``checkpoint`` belong together: start both anew or neither."""
    return _stream_bucket_sums(spark, src, out, checkpoint, poll)


def read_bucket_average(spark: SparkSession, out: str) -> DataFrame:
    use_utc(spark)
    sums = TableSet(spark, out).read("bucket_sums", revisions.SUMS_SCHEMA)
    return revisions.bucket_means(sums, "readings").withColumnRenamed("bucket_ts", "window_start")


def stream_network_window_stats(
    spark: SparkSession, src: str, out: str, checkpoint: str, poll: str | None = None
) -> StreamingQuery:
    """Arriving raw status rows to the same sums; ``read_network_window_stats`` gives
    readings, exact distinct stations and mean bikes per 10-minute window."""
    return _stream_bucket_sums(spark, src, out, checkpoint, poll)


def read_network_window_stats(spark: SparkSession, out: str) -> DataFrame:
    use_utc(spark)
    sums = TableSet(spark, out).read("bucket_sums", revisions.SUMS_SCHEMA)
    bikes = F.sum(F.col("mechanical_sum") + F.col("ebike_sum"))
    return sums.groupBy(F.col("bucket_ts").alias("window_start")).agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("stations"),
        (bikes / F.sum("readings")).cast("double").alias("bikes_avg"),
    )


# The staged columns the stream aggregates read.
_STAGED_ROW = "station_id bigint, reported_at timestamp, bucket_ts timestamp, mechanical bigint, ebike bigint, docks bigint"


def _latest_moments(staged: DataFrame) -> DataFrame:
    """Per station, its latest report time and the sums and counts of its
    readings at that time."""
    moments = staged.groupBy("station_id", "reported_at").agg(
        *[F.sum(m).alias(f"{m}_sum") for m in MEASURES],
        *[F.count(m).alias(f"{m}_n") for m in MEASURES],
        F.count(F.lit(1)).alias("readings"),
    )
    return _latest_of(moments)


def _latest_of(moments: DataFrame) -> DataFrame:
    """Keep each station's latest moment, summing rows that share it.

    Two aggregations in a row, per moment and then per station with
    ``max_by``, so the input is read once and never joined to itself.
    """
    sums = [c for c in moments.columns if c not in ("station_id", "reported_at")]
    per_moment = moments.groupBy("station_id", "reported_at").agg(*[F.sum(c).alias(c) for c in sums])
    latest = per_moment.groupBy("station_id").agg(
        F.max_by(F.struct("reported_at", *sums), F.col("reported_at")).alias("_m")
    )
    return latest.select("station_id", *[F.col(f"_m.{c}").alias(c) for c in ["reported_at", *sums]])


def stream_current_status(
    spark: SparkSession, src: str, out: str, checkpoint: str, poll: str | None = None
) -> StreamingQuery:
    """Keep a current-status table, one row per station, up to date from the
    arriving raw rows by upserting each station's newest reading.

    The table is rewritten in one of two places in turn: batch ``n`` merges
    its readings into what batch ``n - 1`` left in the other place, so a
    replayed batch starts from the same table.  Older readings never replace
    newer ones; more readings at the current time merge into its sums.  The
    table is as large as the station list, not the history.
    """
    use_utc(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        previous = _current_table(spark, out, (batch_id - 1) % 2).where(F.col("batch_id") == batch_id - 1)
        current = _latest_of(previous.drop("batch_id").unionByName(_latest_moments(_staged_rows(df))))
        current.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out}/table-{batch_id % 2}"
        )

    stream = table_stream(spark, src, _raw_table_schema())
    return run(for_each_batch(stream, batch), checkpoint, poll)


def _current_table(spark: SparkSession, out: str, place: int) -> DataFrame:
    schema = _latest_moments(spark.createDataFrame([], _STAGED_ROW)).schema.add("batch_id", "long")
    return read_or_empty(spark, f"{out}/table-{place}", schema)


def read_current_status(spark: SparkSession, out: str) -> DataFrame:
    """The table as the latest batch left it."""
    both = _current_table(spark, out, 0).unionByName(_current_table(spark, out, 1))
    latest = both.agg(F.max("batch_id")).first()[0]
    return both.where(F.col("batch_id").eqNullSafe(F.lit(latest))).select(
        "station_id",
        "reported_at",
        *[(F.col(f"{m}_sum") / F.col(f"{m}_n")).cast("double").alias(m) for m in MEASURES],
        "readings",
    )


def stream_outage_sessions(
    spark: SparkSession, src: str, out: str, checkpoint: str, poll: str | None = None
) -> StreamingQuery:
    """Detect renting outages continuously.

    Each batch appends the sessions that its own not-renting readings form.
    ``read_outage_sessions`` merges them: a session is an interval, and
    merging intervals gives the same sessions as all readings together, so a
    late reading joins or connects sessions found earlier.
    """
    use_utc(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        # Not-renting lines are picked out before staging parses payloads.
        down = _staged_rows(df.where(flag_value("is_renting") == F.lit(False)))
        write_batch(gap_sessions(down, ["station_id"], "reported_at", OUTAGE_GAP_SECONDS), out, batch_id)

    stream = table_stream(spark, src, _raw_table_schema())
    return run(for_each_batch(stream, batch), checkpoint, poll)


_SESSIONS = "station_id bigint, session_start timestamp, session_end timestamp, events bigint"


def read_outage_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions over all batches so far."""
    found = read_or_empty(spark, out, _SESSIONS)
    merged = merge_intervals(
        found, ["station_id"], "session_start", "session_end", "events", OUTAGE_GAP_SECONDS
    )
    return merged.withColumnRenamed("events", "down_readings")


def stream_refresh_marts(
    spark: SparkSession,
    src: str,
    stations: DataFrame,
    out: str,
    checkpoint: str,
    as_of: str,
    poll: str | None = None,
) -> StreamingQuery:
    """After each arriving batch of raw status rows, store the batch in
    ``out/raw`` (replayable by batch id) and rebuild both marts in ``out`` in full,
    so late readings are reflected.  Where files can be read instead of rows,
    ``jobs.deliveries`` does the same without the rebuild."""
    use_utc(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/raw", batch_id)
        raw = read_back(spark, f"{out}/raw", _raw_table_schema())
        marts.publish(spark, staging.stage_status(raw), stations, as_of, out)

    stream = table_stream(spark, src, _raw_table_schema())
    return run(for_each_batch(stream, batch), checkpoint, poll)


def _raw_table_schema() -> T.StructType:
    """The raw status table: the eight feed fields plus load columns."""
    return INPUT_TABLES["status_readings"]
