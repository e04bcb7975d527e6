"""Reports over staged readings and the filled series: current status,
daily summaries, network totals, usage, service, outages and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow import MEASURES, OUTAGE_GAP_SECONDS
from stationflow.functions import epoch_to_timestamp, flag_value, time_of_day
from stationflow.operators.dimension import latest_capacity
from stationflow.operators.elevation import grid_cell
from stationflow.operators.nearby import near_places
from stationflow.operators.sessions import gap_sessions
from stationflow.operators.topk import top_k_per_group
from stationflow.plans import marts, staging
from stationflow.session import read_fact_table, read_table, run_dir, use_utc
from stationflow.sources.tables import kept

AS_OF_TS = "2025-03-14 08:00:00"


def _staged(spark: SparkSession, data_dir: str, raw_filter: F.Column | None = None) -> DataFrame:
    """Staged readings; ``raw_filter`` first cuts the raw lines with a
    cheap test on their own columns, so that only the lines kept have their
    payloads parsed (Spark keeps the order of filter conditions)."""
    use_utc(spark)
    raw = read_fact_table(spark, data_dir, "status_readings")
    return staging.stage_status(raw if raw_filter is None else raw.where(raw_filter))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled series, one row per station and bucket (repeated station
    information rows do not repeat it)."""
    return marts.station_series(_staged(spark, data_dir))


def _bikes() -> F.Column:
    return F.col("mechanical") + F.col("ebike")


def latest_readings(staged: DataFrame, upto: str | None = None) -> DataFrame:
    """Per station, its latest report time (at or before ``upto``) and the
    means over its readings at exactly that time.

    The stations' latest times come first: there is one per station, so they are
    held in memory everywhere and only readings at these times are added up,
    whatever order the rows were loaded in.
    """
    rows = staged.where(F.col("station_id").isNotNull() & F.col("reported_at").isNotNull())
    if upto is not None:
        rows = rows.where(F.col("reported_at") <= F.to_timestamp(F.lit(upto)))
    latest = rows.groupBy("station_id").agg(F.max("reported_at").alias("reported_at"))
    return rows.join(F.broadcast(latest), ["station_id", "reported_at"]).groupBy("station_id", "reported_at").agg(
        *[(F.sum(m) / F.count(m)).cast("double").alias(m) for m in MEASURES], F.count(F.lit(1)).alias("readings")
    )


def current_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known availability of every station."""
    return latest_readings(_staged(spark, data_dir))


def availability_as_of(spark: SparkSession, data_dir: str, as_of_ts: str = AS_OF_TS) -> DataFrame:
    """Each station's availability at ``as_of_ts`` from its latest reading at
    or before it, with the reading's age in seconds."""
    upto = epoch_to_timestamp(F.col("last_reported").cast("bigint")) <= F.to_timestamp(F.lit(as_of_ts))
    latest = latest_readings(_staged(spark, data_dir, upto), upto=as_of_ts)
    age = F.unix_seconds(F.to_timestamp(F.lit(as_of_ts))) - F.unix_seconds("reported_at")
    return latest.select("station_id", "reported_at", *MEASURES, age.alias("age_s"))


def summary_by_day(series: DataFrame) -> DataFrame:
    """Per station and day: bucket count, mean availability, bike range."""
    s = series.withColumn("bikes", _bikes())
    return s.groupBy("station_id", F.to_date("bucket_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("buckets"),
        *[F.avg(m).alias(f"{m}_mean") for m in MEASURES],
        F.min("bikes").alias("bikes_min"),
        F.max("bikes").alias("bikes_max"),
    )


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: bucket count, mean availability, bike range."""
    return summary_by_day(_series(spark, data_dir))


def network_totals(series: DataFrame) -> DataFrame:
    """Network-wide totals per 10-minute bucket."""
    return series.groupBy("bucket_ts").agg(
        F.count(F.lit(1)).alias("stations"), *[F.sum(m).alias(m) for m in MEASURES]
    )


def network_totals_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide totals per 10-minute bucket."""
    return network_totals(_series(spark, data_dir))


def empty_full_by_day(series: DataFrame) -> DataFrame:
    """Per station and day, slots with no bike and slots with no free dock."""
    return series.groupBy("station_id", F.to_date("bucket_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("buckets"),
        F.count_if(_bikes() == 0).alias("empty_slots"),
        F.count_if(F.col("docks") == 0).alias("full_slots"),
    )


def empty_full_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, slots with no bike and slots with no free dock."""
    return empty_full_by_day(_series(spark, data_dir))


def turnover(series: DataFrame) -> DataFrame:
    """Per station and day, the summed absolute change in bikes between
    consecutive buckets, credited to the later bucket's day."""
    w = Window.partitionBy("station_id").orderBy("bucket_ts")
    bikes = _bikes()
    prev_ts = F.lag("bucket_ts").over(w)
    prev_bikes = F.lag(bikes).over(w)
    step = F.when(
        F.unix_seconds("bucket_ts") - F.unix_seconds(prev_ts) == 600, F.abs(bikes - prev_bikes)
    )
    steps = series.select("station_id", F.to_date("bucket_ts").alias("day"), step.alias("step"))
    return steps.groupBy("station_id", "day").agg(
        F.coalesce(F.sum("step"), F.lit(0.0)).cast("double").alias("turnover"),
        F.count(F.lit(1)).alias("buckets"),
    )


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, total absolute change in bikes."""
    return turnover(_series(spark, data_dir))


def busiest_stations_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest turnover each day."""
    t = turnover(_series(spark, data_dir))
    top = top_k_per_group(
        t, ["day"], [F.desc("turnover"), F.asc("station_id")], k, "day_rank", spread_by="station_id"
    )
    return top.select("day", "day_rank", "station_id", "turnover")


def station_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, the mean share of docks holding a bike."""
    capacity = latest_capacity(read_table(spark, data_dir, "station_info")).where(
        F.col("capacity") > 0
    )
    days = _series(spark, data_dir).groupBy("station_id", F.to_date("bucket_ts").alias("day")).agg(
        F.avg(_bikes()).alias("bikes")
    )
    return days.join(capacity, "station_id").select(
        "station_id", "day", (F.col("bikes") / F.col("capacity")).alias("occupancy"), "capacity"
    )


def service_flag_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, the share of readings installed, renting and
    accepting returns (among readings stating the flag)."""
    s = _staged(spark, data_dir).where(
        F.col("station_id").isNotNull() & F.col("reported_at").isNotNull()
    )
    return s.groupBy("station_id", F.to_date("reported_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[
            F.avg(F.col(f).cast("double")).alias(f"{f[3:]}_share")
            for f in ("is_installed", "is_renting", "is_returning")
        ],
    )


def down_readings(staged: DataFrame) -> DataFrame:
    return staged.where(
        F.col("station_id").isNotNull()
        & F.col("reported_at").isNotNull()
        & (F.col("is_renting") == F.lit(False))
    )


def outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods when a station stopped renting: not-renting readings at most
    20 minutes apart form one session."""
    not_renting = flag_value("is_renting") == F.lit(False)
    sessions = gap_sessions(
        down_readings(_staged(spark, data_dir, not_renting)),
        ["station_id"],
        "reported_at",
        OUTAGE_GAP_SECONDS,
    )
    return sessions.select(
        "station_id", "session_start", "session_end", F.col("events").alias("down_readings")
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 24-slot typical day per station."""
    s = _series(spark, data_dir)
    return s.groupBy("station_id", F.hour("bucket_ts").cast("bigint").alias("hour")).agg(
        *[F.avg(m).alias(f"{m}_avg") for m in MEASURES]
    )


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical day per station for weekdays and for weekends."""
    s = _series(spark, data_dir)
    day_type = F.when(F.dayofweek("bucket_ts").isin(1, 7), "weekend").otherwise("weekday")
    return s.groupBy(
        "station_id", day_type.alias("day_type"), time_of_day("bucket_ts").alias("time_of_day")
    ).agg(*[F.avg(m).alias(f"{m}_avg") for m in MEASURES], F.count(F.lit(1)).alias("days"))


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets whose bikes depart from the station's usual value for that
    time of day by more than three population standard deviations."""
    s = _series(spark, data_dir).select(
        "station_id", "bucket_ts", _bikes().alias("bikes"), time_of_day("bucket_ts").alias("tod")
    ).where(F.col("bikes").isNotNull())
    slot = Window.partitionBy("station_id", "tod")
    stats = s.withColumns(
        {"slot_mean": F.avg("bikes").over(slot), "slot_std": F.stddev_pop("bikes").over(slot)}
    )
    return stats.where(
        (F.col("slot_std") > 0) & (F.abs(F.col("bikes") - F.col("slot_mean")) > 3 * F.col("slot_std"))
    ).select("station_id", "bucket_ts", "bikes", "slot_mean", "slot_std")


def approx_stations_reporting_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per day (HyperLogLog++) and the
    exact number of readings."""
    s = _staged(spark, data_dir).where(
        F.col("station_id").isNotNull() & F.col("reported_at").isNotNull()
    )
    return s.groupBy(F.to_date("reported_at").alias("day")).agg(
        F.approx_count_distinct("station_id", rsd=0.01).cast("double").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of bikes per station."""
    s = _staged(spark, data_dir).where(F.col("station_id").isNotNull())
    q = F.percentile_approx(_bikes(), [0.5, 0.9], 1000)
    return s.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "station_id",
        "readings",
        F.col("_q")[0].cast("bigint").alias("bikes_p50"),
        F.col("_q")[1].cast("bigint").alias("bikes_p90"),
    )


def approx_profile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th and 90th percentiles of bikes per station and time
    of day, the band around the typical day."""
    s = _series(spark, data_dir).select(
        "station_id", time_of_day("bucket_ts").alias("time_of_day"), _bikes().alias("bikes")
    ).where(F.col("bikes").isNotNull())
    q = F.percentile_approx("bikes", [0.1, 0.9], 1000)
    return s.groupBy("station_id", "time_of_day").agg(
        F.count(F.lit(1)).alias("buckets"), q.alias("_q")
    ).select(
        "station_id",
        "time_of_day",
        "buckets",
        F.col("_q")[0].cast("double").alias("bikes_p10"),
        F.col("_q")[1].cast("double").alias("bikes_p90"),
    )


def empty_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive 10-minute buckets in which a station's filled
    series shows no bike at all (mechanical + ebike exactly 0): start, end
    and length of each run.

    Gaps and islands: among a station's empty buckets, consecutive ones
    share ``bucket index - row number``.  The window sorts one station's
    empty buckets, bounded by its time span, not by its readings.
    """
    s = _series(spark, data_dir).where(_bikes() == 0)
    w = Window.partitionBy("station_id").orderBy("bucket_ts")
    run = (F.unix_seconds("bucket_ts") / 600).cast("bigint") - F.row_number().over(w)
    return (
        s.withColumn("_run", run)
        .groupBy("station_id", "_run")
        .agg(
            F.min("bucket_ts").alias("spell_start"),
            F.max("bucket_ts").alias("spell_end"),
            F.count(F.lit(1)).alias("buckets"),
        )
        .drop("_run")
    )


def zone_totals_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed zone (the landed file's folder) and 10-minute bucket: staged
    readings, distinct reporting stations and mean bikes."""
    use_utc(spark)
    staged = staging.stage_status(
        read_fact_table(spark, data_dir, "status_readings"), keep=["source_file"]
    ).where(F.col("station_id").isNotNull() & F.col("bucket_ts").isNotNull())
    zone = F.regexp_extract("source_file", r"^([^/]*)/", 1)
    return staged.groupBy(zone.alias("zone"), "bucket_ts").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.avg(_bikes()).alias("bikes_avg"),
    )


def ebike_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, the share of e-bikes among available bikes over
    the filled series (null when no bike was available all day)."""
    s = _series(spark, data_dir).where(_bikes().isNotNull())
    return s.groupBy("station_id", F.to_date("bucket_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("buckets"),
        (F.sum("ebike") / F.nullif(F.sum(_bikes()), F.lit(0.0))).alias("ebike_share"),
    )


def profile_drift(series: DataFrame, end_day, days: int = 7) -> DataFrame:
    """Per station, how far the latest ``days`` days' typical day moved
    from the ``days`` days before them.

    The window ending on ``end_day`` (inclusive) is "this week" and the one
    before it "last week".  For each 10-minute time of day the mean bikes
    (mechanical + e-bikes) of the filled series is taken in each week; the
    slots present in both weeks are compared: their count, each week's mean
    over them, the mean absolute change and the root mean square change.
    One aggregation per station and slot gives both weeks' means at once,
    so the series is shuffled once; a station's work is bounded by its
    144 slots, however many readings it has.
    """
    age = F.datediff(F.lit(end_day).cast("date"), F.to_date("bucket_ts"))
    rows = series.select(
        "station_id",
        time_of_day("bucket_ts").alias("time_of_day"),
        _bikes().alias("bikes"),
        age.alias("age"),
    ).where(F.col("bikes").isNotNull() & F.col("age").between(0, 2 * days - 1))
    slots = rows.groupBy("station_id", "time_of_day").agg(
        F.avg(F.when(F.col("age") < days, F.col("bikes"))).alias("this_week"),
        F.avg(F.when(F.col("age") >= days, F.col("bikes"))).alias("last_week"),
    )
    change = F.col("this_week") - F.col("last_week")
    return (
        slots.where(F.col("this_week").isNotNull() & F.col("last_week").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("slots"),
            F.avg("this_week").alias("this_week_bikes"),
            F.avg("last_week").alias("last_week_bikes"),
            F.avg(F.abs(change)).alias("mean_abs_change"),
            F.sqrt(F.avg(change * change)).alias("rms_change"),
        )
    )


def station_profile_drift(
    spark: SparkSession, data_dir: str, end_day: str | None = None, days: int = 7
) -> DataFrame:
    """Stations whose use changed: this week's typical day against last
    week's, per station.  Weeks end on ``end_day``, by default the day of
    the latest bucket in the series (one scalar read ahead of the job)."""
    staged = _staged(spark, data_dir)
    if end_day is None:
        latest = staged.where(F.col("station_id").isNotNull()).agg(
            F.date_format(F.max("bucket_ts"), "yyyy-MM-dd").alias("day")
        )
        end_day = latest.first()["day"] or "1970-01-01"
    return profile_drift(marts.station_series(staged), end_day, days)


def latest_positions(stations: DataFrame) -> DataFrame:
    """Each station's latest coordinates; stations without any are left out."""
    located = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    latest = F.max_by(F.struct("lat", "lon"), F.struct("loaded_at", "lat", "lon")).alias("_p")
    return located.groupBy("station_id").agg(latest).select("station_id", "_p.lat", "_p.lon")


def stranded_buckets(series: DataFrame, positions: DataFrame, radius_m: float) -> DataFrame:
    """Per station and day with an empty bucket, how many buckets had no bike at the
    station, and in how many of these no station within ``radius_m`` had one.

    Stations are joined by place.  Any number of stations at one place count as one
    there, so a crowded place adds no pairs.
    """
    spark = series.sparkSession
    places = positions.groupBy("lat", "lon").agg(F.min("station_id").alias("place"))
    placed = series.select("station_id", "bucket_ts", _bikes().alias("bikes")).join(positions.join(places, ["lat", "lon"]), "station_id")
    rows = kept(
        placed.where((F.col("bikes") == 0) | (F.col("bikes") >= 1)).select("station_id", "place", "bucket_ts", "bikes"),
        run_dir(spark, "placed_bikes"),
    )
    empty = rows.where("bikes = 0")
    supplied = rows.where("bikes >= 1").select(F.col("place").alias("other"), "bucket_ts").distinct()
    near = kept(near_places(places, radius_m), run_dir(spark, "near_places"))
    helped = (
        empty.select("place", "bucket_ts").distinct().join(near, "place").join(supplied, ["other", "bucket_ts"], "left_semi")
        .select("place", "bucket_ts").distinct().withColumn("helped", F.lit(True))
    )
    return empty.join(helped, ["place", "bucket_ts"], "left").groupBy("station_id", F.to_date("bucket_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("empty_buckets"), F.count_if(F.col("helped").isNull()).alias("stranded_buckets")
    )


def empty_without_alternative(spark: SparkSession, data_dir: str, radius_m: float = 500.0) -> DataFrame:
    """How often riders found no bike at a station nor at any other within
    ``radius_m``, per station and day."""
    positions = latest_positions(read_table(spark, data_dir, "station_info"))
    return stranded_buckets(_series(spark, data_dir), positions, radius_m)


def rebalancing_cells(spark: SparkSession, data_dir: str, places: int = 2) -> DataFrame:
    """Where bikes could be moved: per coordinate cell and time of day, how
    many stations are usually empty and how many usually full, for cells
    holding both at once.

    A station is usually empty at a time of day when its filled series has
    no bike in more than half of that slot's buckets, and usually full when
    it has no free dock in more than half.  Its cell is its latest
    coordinates from station information rounded to ``places`` decimals
    (about a kilometre).  Counts per cell, never station pairs, so a dense
    cell adds no rows; a station's work is bounded by its 144 slots.
    """
    s = _series(spark, data_dir)
    slots = s.groupBy("station_id", time_of_day("bucket_ts").alias("time_of_day")).agg(
        F.avg(F.when(_bikes().isNotNull(), (_bikes() == 0).cast("double"))).alias("empty_share"),
        F.avg(F.when(F.col("docks").isNotNull(), (F.col("docks") == 0).cast("double"))).alias(
            "full_share"
        ),
    )
    cells = latest_positions(read_table(spark, data_dir, "station_info")).select(
        "station_id", grid_cell("lat", places).alias("cell_lat"), grid_cell("lon", places).alias("cell_lon")
    )
    per_cell = slots.join(cells, "station_id").groupBy("cell_lat", "cell_lon", "time_of_day").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("empty_share") > 0.5).alias("empty_stations"),
        F.count_if(F.col("full_share") > 0.5).alias("full_stations"),
    )
    return per_cell.where((F.col("empty_stations") > 0) & (F.col("full_stations") > 0)).select(
        F.col("cell_lat").cast("double").alias("cell_lat"),
        F.col("cell_lon").cast("double").alias("cell_lon"),
        "time_of_day",
        "stations",
        "empty_stations",
        "full_stations",
    )
