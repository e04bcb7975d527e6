"""Reference SQL for the jobs, written for DuckDB over the input tables
registered as views under their own names.

Each statement states what a job returns in plain set-oriented SQL, in the
most direct form: the gap-filling ones build the dense grid and join, the
opposite of the jobs' sparse plans.  Tests compare every job with its
statement.
"""

# Staged readings: payload counts by position, epoch to timestamp, 10-minute
# bucket, flags from "1"/"0"/"true"/"false".
STAGED_READINGS_TEMPLATE = """
typed AS (
  SELECT r.*,
    CASE WHEN json_valid(num_bikes_available_types)
          AND json_type(num_bikes_available_types) = 'ARRAY'
         THEN num_bikes_available_types END AS p
  FROM {source} r
),
counted AS (
  SELECT t.*,
    CASE WHEN json_type(p, '$[0]') = 'OBJECT' THEN json_extract(p, '$[0].mechanical') END AS mj,
    CASE WHEN json_type(p, '$[1]') = 'OBJECT' THEN json_extract(p, '$[1].ebike') END AS ej
  FROM typed t
),
staged_all AS (
  SELECT
    CAST(station_id AS BIGINT) AS station_id,
    make_timestamp(last_reported * 1000000) AS reported_at,
    make_timestamp((last_reported - (((last_reported % 600) + 600) % 600)) * 1000000) AS bucket_ts,
    CAST(num_docks_available AS BIGINT) AS docks,
    CASE WHEN json_type(mj) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(round(CAST(mj AS DOUBLE)) AS BIGINT)
         WHEN json_type(mj) = 'VARCHAR'
           THEN CAST(round(TRY_CAST(json_extract_string(mj, '$') AS DOUBLE)) AS BIGINT) END AS mechanical,
    CASE WHEN json_type(ej) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(round(CAST(ej AS DOUBLE)) AS BIGINT)
         WHEN json_type(ej) = 'VARCHAR'
           THEN CAST(round(TRY_CAST(json_extract_string(ej, '$') AS DOUBLE)) AS BIGINT) END AS ebike,
    CASE WHEN lower(trim(is_installed)) IN ('1', 'true') THEN true
         WHEN lower(trim(is_installed)) IN ('0', 'false') THEN false END AS is_installed,
    CASE WHEN lower(trim(is_renting)) IN ('1', 'true') THEN true
         WHEN lower(trim(is_renting)) IN ('0', 'false') THEN false END AS is_renting,
    CASE WHEN lower(trim(is_returning)) IN ('1', 'true') THEN true
         WHEN lower(trim(is_returning)) IN ('0', 'false') THEN false END AS is_returning,
    {passthrough}
  FROM counted
),
staged AS (
  SELECT * FROM staged_all WHERE mechanical IS NOT NULL AND ebike IS NOT NULL
)"""

STAGED_READINGS_CTE = STAGED_READINGS_TEMPLATE.format(
    source="status_readings", passthrough="record_id, num_bikes_available, source_file, loaded_at"
)

STAGED_COLUMNS = (
    "station_id, reported_at, bucket_ts, docks, mechanical, ebike, "
    "is_installed, is_renting, is_returning"
)

def _nearest_known(measure: str) -> tuple[str, str]:
    """A measure's values around each bucket of the spine, and the joins that find them."""
    known = f"(SELECT station_id, bucket_ts AS ts, {measure} AS v FROM bucket_means WHERE {measure} IS NOT NULL)"
    columns = (
        f"m.{measure} AS {measure}_actual, {measure}_b.v AS {measure}_prev, {measure}_b.ts AS {measure}_prev_ts, "
        f"{measure}_a.v AS {measure}_after, {measure}_a.ts AS {measure}_after_ts"
    )
    joins = "".join(
        f"\n  ASOF LEFT JOIN {known} {measure}_{side} "
        f"ON s.station_id = {measure}_{side}.station_id AND s.bucket_ts {comparison} {measure}_{side}.ts"
        for side, comparison in (("b", ">"), ("a", "<"))
    )
    return columns, joins


_NEAREST = [_nearest_known(m) for m in ("mechanical", "ebike", "docks")]

BUCKET_MEANS_CTE = """
bucket_means AS (
  SELECT station_id, bucket_ts,
    avg(mechanical) AS mechanical, avg(ebike) AS ebike, avg(docks) AS docks,
    count(*) AS readings
  FROM staged
  WHERE station_id IS NOT NULL AND bucket_ts IS NOT NULL
  GROUP BY station_id, bucket_ts
),
bounds AS (
  SELECT station_id, min(bucket_ts) AS lo, max(bucket_ts) AS hi
  FROM bucket_means GROUP BY station_id
),
spine AS (
  SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS bucket_ts
  FROM bounds
),
neighbours AS (
  SELECT s.station_id, s.bucket_ts,
    """ + ",\n    ".join(columns for columns, _ in _NEAREST) + """,
    CASE WHEN s.bucket_ts > e.lo THEN s.bucket_ts - INTERVAL 10 MINUTE END AS time_before,
    CASE WHEN s.bucket_ts < e.hi THEN s.bucket_ts + INTERVAL 10 MINUTE END AS time_after
  FROM spine s
  JOIN bounds e ON e.station_id = s.station_id
  LEFT JOIN bucket_means m ON m.station_id = s.station_id AND m.bucket_ts = s.bucket_ts""" + "".join(joins for _, joins in _NEAREST) + """
),
filled AS (
  SELECT station_id, bucket_ts,
    coalesce(mechanical_actual, (mechanical_prev + mechanical_after) / 2) AS mechanical,
    coalesce(ebike_actual, (ebike_prev + ebike_after) / 2) AS ebike,
    coalesce(docks_actual, (docks_prev + docks_after) / 2) AS docks
  FROM neighbours
)"""

_WITH = "WITH " + STAGED_READINGS_CTE
_WITH_SERIES = _WITH + "," + BUCKET_MEANS_CTE

STAGE_STATUS_SQL = _WITH + f"\nSELECT {STAGED_COLUMNS} FROM staged"

BUCKET_AVERAGE_SQL = _WITH_SERIES + "\nSELECT * FROM bucket_means"

STATION_TIME_BOUNDS_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, lo AS first_bucket, hi AS last_bucket,
  CAST((epoch(hi) - epoch(lo)) / 600 AS BIGINT) + 1 AS buckets
FROM bounds"""
)

TIME_SPINE_SQL = _WITH_SERIES + "\nSELECT station_id, bucket_ts FROM spine"

STATUS_GRID_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, bucket_ts,
  mechanical_actual, coalesce(mechanical_actual, mechanical_prev) AS mechanical_before, mechanical_after,
  ebike_actual, coalesce(ebike_actual, ebike_prev) AS ebike_before, ebike_after,
  docks_actual, coalesce(docks_actual, docks_prev) AS docks_before, docks_after,
  time_before, time_after
FROM neighbours"""
)

FORWARD_FILL_SERIES_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, bucket_ts,
  coalesce(mechanical_actual, mechanical_prev) AS mechanical,
  coalesce(ebike_actual, ebike_prev) AS ebike,
  coalesce(docks_actual, docks_prev) AS docks
FROM neighbours"""
)

NEXT_KNOWN_SERIES_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, bucket_ts, mechanical_after AS mechanical, ebike_after AS ebike,
  docks_after AS docks
FROM neighbours"""
)

FILL_GAPS_LINEAR_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, bucket_ts,
  coalesce(mechanical_actual, mechanical_prev + (epoch(bucket_ts) - epoch(mechanical_prev_ts))
    * (mechanical_after - mechanical_prev) / (epoch(mechanical_after_ts) - epoch(mechanical_prev_ts))) AS mechanical,
  coalesce(ebike_actual, ebike_prev + (epoch(bucket_ts) - epoch(ebike_prev_ts))
    * (ebike_after - ebike_prev) / (epoch(ebike_after_ts) - epoch(ebike_prev_ts))) AS ebike,
  coalesce(docks_actual, docks_prev + (epoch(bucket_ts) - epoch(docks_prev_ts))
    * (docks_after - docks_prev) / (epoch(docks_after_ts) - epoch(docks_prev_ts))) AS docks
FROM neighbours"""
)

TRIM_TO_STATION_BOUNDS_SQL = (
    _WITH
    + f"""
SELECT {STAGED_COLUMNS} FROM staged a
WHERE a.bucket_ts <= (SELECT max(b.bucket_ts) FROM staged b WHERE b.station_id = a.station_id)"""
)

SERIES_GAPS_SQL = (
    _WITH_SERIES
    + """,
missing AS (
  SELECT g.station_id, g.bucket_ts,
    epoch(g.bucket_ts) / 600 - row_number() OVER (PARTITION BY g.station_id ORDER BY g.bucket_ts) AS run
  FROM spine g ANTI JOIN bucket_means b USING (station_id, bucket_ts)
)
SELECT station_id, min(bucket_ts) AS gap_start, max(bucket_ts) AS gap_end, count(*) AS missing_buckets
FROM missing GROUP BY station_id, run"""
)

SERIES_FILL_SHARE_SQL = (
    _WITH_SERIES
    + """
SELECT s.station_id, s.n AS spine_buckets, o.n AS observed_buckets,
  1 - o.n / s.n AS filled_share
FROM (SELECT station_id, count(*) AS n FROM spine GROUP BY 1) s
JOIN (SELECT station_id, count(*) AS n FROM bucket_means GROUP BY 1) o USING (station_id)"""
)

SERIES_TAIL = """
SELECT f.station_id, i.name, i.lat, i.lon, f.bucket_ts, f.mechanical, f.ebike, f.docks
FROM filled f LEFT JOIN station_info i ON i.station_id = f.station_id"""

BUILD_AVAILABILITY_SERIES_SQL = _WITH_SERIES + SERIES_TAIL

# Shortest round-trip decimal, at least one digit after the point.
_PLAIN = (
    "CASE WHEN {x} IS NULL THEN NULL WHEN CAST({x} AS VARCHAR) LIKE '%.%' "
    "OR CAST({x} AS VARCHAR) LIKE '%e%' THEN CAST({x} AS VARCHAR) "
    "ELSE CAST({x} AS VARCHAR) || '.0' END"
)

SERIES_AND_PROFILE_CTES = """
series AS (
  SELECT f.station_id, i.name, i.lat, i.lon, f.bucket_ts, f.mechanical, f.ebike, f.docks
  FROM filled f LEFT JOIN station_info i ON i.station_id = f.station_id
),
profile AS (
  SELECT station_id, name, lat, lon, strftime(bucket_ts, '%H:%M:%S') AS time_of_day,
    avg(mechanical) AS mechanical_avg, avg(ebike) AS ebike_avg, avg(docks) AS docks_avg
  FROM series GROUP BY ALL
)"""

DAILY_PROFILE_TAIL = SERIES_AND_PROFILE_CTES + f"""
SELECT station_id, name, lat, lon, time_of_day, mechanical_avg, ebike_avg, docks_avg,
  CAST(substr(time_of_day, 1, 2) AS BIGINT) AS hour,
  CAST(strptime('2025-03-17 ' || time_of_day, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS display_ts,
  {_PLAIN.format(x="lat")} || ',' || {_PLAIN.format(x="lon")} AS location
FROM profile"""

BUILD_DAILY_PROFILE_SQL = _WITH_SERIES + "," + DAILY_PROFILE_TAIL
PROFILE_SORTED_BY_STATION_SQL = BUILD_DAILY_PROFILE_SQL

REFERENCE_SQL = {
    "stage_status": STAGE_STATUS_SQL,
    "bucket_average": BUCKET_AVERAGE_SQL,
    "station_time_bounds": STATION_TIME_BOUNDS_SQL,
    "time_spine": TIME_SPINE_SQL,
    "status_grid": STATUS_GRID_SQL,
    "forward_fill_series": FORWARD_FILL_SERIES_SQL,
    "next_known_series": NEXT_KNOWN_SERIES_SQL,
    "fill_gaps_linear": FILL_GAPS_LINEAR_SQL,
    "trim_to_station_bounds": TRIM_TO_STATION_BOUNDS_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "series_fill_share": SERIES_FILL_SHARE_SQL,
    "build_availability_series": BUILD_AVAILABILITY_SERIES_SQL,
    "build_daily_profile": BUILD_DAILY_PROFILE_SQL,
    "profile_sorted_by_station": PROFILE_SORTED_BY_STATION_SQL,
}

# ---------------------------------------------------------------------------
# Checks and load audits.

_TYPED_STATUS = """
typed_status AS (
  SELECT station_id, reported_at AS last_reported,
    CAST(num_bikes_available AS BIGINT) AS num_bikes_available,
    docks AS num_docks_available,
    mechanical AS num_bikes_available_mechanical, ebike AS num_bikes_available_ebike,
    is_installed, is_renting, is_returning
  FROM staged_all
)"""

_STATUS_COLUMNS = [
    "station_id",
    "last_reported",
    "num_bikes_available",
    "num_docks_available",
    "num_bikes_available_mechanical",
    "num_bikes_available_ebike",
    "is_installed",
    "is_renting",
    "is_returning",
]
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _STATUS_COLUMNS)

LOAD_TYPED_STATUS_SQL = _WITH + "," + _TYPED_STATUS + f"\nSELECT * FROM typed_status WHERE NOT ({_ANY_NULL})"

CHECK_NOT_NULL_STATUS_SQL = (
    _WITH
    + ","
    + _TYPED_STATUS
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM typed_status"
        for c in _STATUS_COLUMNS
    )
)

CHECK_READING_KEYS_SQL = """
SELECT station_id, make_timestamp(last_reported * 1000000) AS last_reported, count(*) AS copies
FROM status_readings
WHERE station_id IS NOT NULL AND last_reported IS NOT NULL
GROUP BY station_id, last_reported HAVING count(*) > 1"""

CHECK_STATION_KEYS_SQL = """
SELECT station_id, count(*) AS copies,
  count(DISTINCT {'c': stationCode, 'n': name, 'a': lat, 'o': lon, 'k': capacity}) AS versions
FROM station_info GROUP BY station_id HAVING count(*) > 1"""

CHECK_UNKNOWN_STATIONS_SQL = """
SELECT station_id, count(*) AS readings FROM status_readings r
WHERE station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM station_info i WHERE i.station_id = r.station_id)
GROUP BY station_id"""

CHECK_NAME_LENGTH_SQL = """
SELECT station_id, CAST(length(name) AS BIGINT) AS name_length, loaded_at
FROM station_info WHERE length(name) > 255"""

DATA_QUALITY_SUMMARY_SQL = (
    _WITH
    + ","
    + _TYPED_STATUS
    + f"""
SELECT 'null_required' AS check_name, count(*) FILTER (WHERE {_ANY_NULL}) AS violations FROM typed_status
UNION ALL
SELECT 'duplicate_reading_key', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM status_readings
  WHERE station_id IS NOT NULL AND last_reported IS NOT NULL
  GROUP BY station_id, last_reported)
UNION ALL
SELECT 'duplicate_station_key', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM station_info GROUP BY station_id)
UNION ALL
SELECT 'unknown_station', count(*) FROM status_readings r
WHERE station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM station_info i WHERE i.station_id = r.station_id)
UNION ALL
SELECT 'long_name', count(*) FROM station_info WHERE length(name) > 255
UNION ALL
SELECT 'rejected_payload', count(*) FROM staged_all WHERE mechanical IS NULL OR ebike IS NULL"""
)

QUARANTINE_REJECTED_READINGS_SQL = (
    _WITH
    + """
SELECT record_id, station_id, source_file,
  CASE WHEN station_id IS NULL THEN 'null_station'
       WHEN reported_at IS NULL THEN 'null_time'
       WHEN num_bikes_available_types IS NULL THEN 'null_payload'
       WHEN p IS NULL THEN 'unparsable_payload'
       WHEN json_array_length(p) < 2 THEN 'short_payload'
       ELSE 'missing_count' END AS reason
FROM (SELECT s.*, t.p, t.num_bikes_available_types FROM staged_all s
      JOIN typed t USING (record_id))
WHERE station_id IS NULL OR reported_at IS NULL OR mechanical IS NULL OR ebike IS NULL"""
)

_FILE_LOADS = """
WITH loads AS (
  SELECT source_file, loaded_at, count(*) AS lines FROM status_readings GROUP BY ALL
)"""

DUPLICATE_FILE_LOADS_SQL = (
    _FILE_LOADS
    + """
SELECT source_file, count(*) AS loads, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at, arg_min(lines, loaded_at) AS first_lines,
  sum(lines) AS total_lines
FROM loads GROUP BY source_file HAVING count(*) > 1"""
)

LOAD_LATENCY_REPORT_SQL = (
    _FILE_LOADS
    + """,
per_file AS (
  SELECT source_file, min(loaded_at) AS first_loaded_at, arg_min(lines, loaded_at) AS lines,
    regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                   '(\\d{4}-\\d{2}-\\d{2}_\\d{2}-\\d{2}-\\d{2})\\.jsonl$', 1) AS stamp
  FROM loads GROUP BY source_file
)
SELECT source_file,
  CASE WHEN stamp <> '' THEN try_strptime(stamp, '%Y-%m-%d_%H-%M-%S') END AS file_time,
  first_loaded_at,
  CAST(epoch(first_loaded_at) - epoch(CASE WHEN stamp <> '' THEN try_strptime(stamp, '%Y-%m-%d_%H-%M-%S') END) AS BIGINT) AS latency_s,
  lines
FROM per_file"""
)

STATION_DIMENSION_CONFLICTS_SQL = """
SELECT station_id,
  count(DISTINCT {'c': stationCode, 'n': name, 'a': lat, 'o': lon, 'k': capacity}) AS versions,
  list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
FROM station_info GROUP BY station_id
HAVING count(DISTINCT {'c': stationCode, 'n': name, 'a': lat, 'o': lon, 'k': capacity}) > 1"""

BIKE_COUNT_MISMATCHES_SQL = (
    _WITH
    + """
SELECT record_id, station_id, num_bikes_available, mechanical, ebike FROM staged
WHERE num_bikes_available IS NOT NULL AND num_bikes_available <> mechanical + ebike"""
)

_CAPACITY = """
capacity AS (
  SELECT station_id, arg_max(capacity, (loaded_at, capacity)) AS capacity
  FROM station_info WHERE capacity IS NOT NULL GROUP BY station_id
)"""

CAPACITY_VIOLATIONS_SQL = (
    _WITH
    + ","
    + _CAPACITY
    + """
SELECT record_id, s.station_id, reported_at, mechanical + ebike + docks AS occupied, c.capacity
FROM staged s JOIN capacity c USING (station_id)
WHERE s.station_id IS NOT NULL AND docks IS NOT NULL AND mechanical + ebike + docks > c.capacity"""
)

# ---------------------------------------------------------------------------
# Reports.

_LATEST = """
moments AS (
  SELECT station_id, reported_at, avg(mechanical) AS mechanical, avg(ebike) AS ebike,
    avg(docks) AS docks, count(*) AS readings
  FROM staged WHERE station_id IS NOT NULL AND reported_at IS NOT NULL {extra}
  GROUP BY station_id, reported_at
),
latest AS (
  SELECT * FROM moments m
  WHERE reported_at = (SELECT max(reported_at) FROM moments x WHERE x.station_id = m.station_id)
)"""

CURRENT_STATION_STATUS_SQL = (
    _WITH + "," + _LATEST.format(extra="") + "\nSELECT * FROM latest"
)

AVAILABILITY_AS_OF_SQL = (
    _WITH
    + ","
    + _LATEST.format(extra="AND reported_at <= TIMESTAMP '2025-03-14 08:00:00'")
    + """
SELECT station_id, reported_at, mechanical, ebike, docks,
  CAST(epoch(TIMESTAMP '2025-03-14 08:00:00') - epoch(reported_at) AS BIGINT) AS age_s
FROM latest"""
)

DAILY_STATION_SUMMARY_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, CAST(bucket_ts AS DATE) AS day, count(*) AS buckets,
  avg(mechanical) AS mechanical_mean, avg(ebike) AS ebike_mean, avg(docks) AS docks_mean,
  min(mechanical + ebike) AS bikes_min, max(mechanical + ebike) AS bikes_max
FROM filled GROUP BY ALL"""
)

NETWORK_TOTALS_10MIN_SQL = (
    _WITH_SERIES
    + """
SELECT bucket_ts, count(*) AS stations, sum(mechanical) AS mechanical, sum(ebike) AS ebike,
  sum(docks) AS docks
FROM filled GROUP BY bucket_ts"""
)

EMPTY_FULL_SLOTS_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, CAST(bucket_ts AS DATE) AS day, count(*) AS buckets,
  count(*) FILTER (WHERE mechanical + ebike = 0) AS empty_slots,
  count(*) FILTER (WHERE docks = 0) AS full_slots
FROM filled GROUP BY ALL"""
)

_TURNOVER = """
turnover AS (
  SELECT a.station_id, CAST(a.bucket_ts AS DATE) AS day,
    coalesce(sum(abs((a.mechanical + a.ebike) - (b.mechanical + b.ebike))), 0) AS turnover,
    count(*) AS buckets
  FROM filled a LEFT JOIN filled b
    ON b.station_id = a.station_id AND b.bucket_ts = a.bucket_ts - INTERVAL 10 MINUTE
  GROUP BY ALL
)"""

STATION_TURNOVER_SQL = _WITH_SERIES + "," + _TURNOVER + "\nSELECT * FROM turnover"

BUSIEST_STATIONS_DAILY_SQL = (
    _WITH_SERIES
    + ","
    + _TURNOVER
    + """
SELECT day, day_rank, station_id, turnover FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY turnover DESC, station_id) AS day_rank
  FROM turnover)
WHERE day_rank <= 10"""
)

STATION_OCCUPANCY_DAILY_SQL = (
    _WITH_SERIES
    + ","
    + _CAPACITY
    + """
SELECT f.station_id, CAST(bucket_ts AS DATE) AS day,
  avg((mechanical + ebike) / c.capacity) AS occupancy, any_value(c.capacity) AS capacity
FROM filled f JOIN capacity c USING (station_id)
WHERE c.capacity > 0 GROUP BY ALL"""
)

SERVICE_FLAG_UPTIME_SQL = (
    _WITH
    + """
SELECT station_id, CAST(reported_at AS DATE) AS day, count(*) AS readings,
  avg(CAST(is_installed AS DOUBLE)) AS installed_share,
  avg(CAST(is_renting AS DOUBLE)) AS renting_share,
  avg(CAST(is_returning AS DOUBLE)) AS returning_share
FROM staged WHERE station_id IS NOT NULL AND reported_at IS NOT NULL GROUP BY ALL"""
)

OUTAGE_SESSIONS_SQL = (
    _WITH
    + """,
down AS (
  SELECT station_id, reported_at,
    CASE WHEN epoch(reported_at) - epoch(lag(reported_at) OVER w) <= 1200 THEN 0 ELSE 1 END AS new_session
  FROM staged
  WHERE station_id IS NOT NULL AND reported_at IS NOT NULL AND is_renting = false
  WINDOW w AS (PARTITION BY station_id ORDER BY reported_at)
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY station_id ORDER BY reported_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM down
)
SELECT station_id, min(reported_at) AS session_start, max(reported_at) AS session_end,
  count(*) AS down_readings
FROM numbered GROUP BY station_id, session"""
)

HOURLY_PROFILE_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, CAST(hour(bucket_ts) AS BIGINT) AS hour, avg(mechanical) AS mechanical_avg,
  avg(ebike) AS ebike_avg, avg(docks) AS docks_avg
FROM filled GROUP BY ALL"""
)

WEEKDAY_WEEKEND_PROFILE_SQL = (
    _WITH_SERIES
    + """
SELECT station_id,
  CASE WHEN dayofweek(bucket_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
  strftime(bucket_ts, '%H:%M:%S') AS time_of_day,
  avg(mechanical) AS mechanical_avg, avg(ebike) AS ebike_avg, avg(docks) AS docks_avg,
  count(*) AS days
FROM filled GROUP BY ALL"""
)

AVAILABILITY_ANOMALIES_SQL = (
    _WITH_SERIES
    + """,
b AS (
  SELECT station_id, bucket_ts, mechanical + ebike AS bikes,
    strftime(bucket_ts, '%H:%M:%S') AS tod
  FROM filled WHERE mechanical + ebike IS NOT NULL
),
s AS (
  SELECT *, avg(bikes) OVER w AS slot_mean, stddev_pop(bikes) OVER w AS slot_std
  FROM b WINDOW w AS (PARTITION BY station_id, tod)
)
SELECT station_id, bucket_ts, bikes, slot_mean, slot_std FROM s
WHERE slot_std > 0 AND abs(bikes - slot_mean) > 3 * slot_std"""
)

REFERENCE_SQL.update(
    {
        "load_typed_status": LOAD_TYPED_STATUS_SQL,
        "check_not_null_status": CHECK_NOT_NULL_STATUS_SQL,
        "check_reading_keys": CHECK_READING_KEYS_SQL,
        "check_station_keys": CHECK_STATION_KEYS_SQL,
        "check_unknown_stations": CHECK_UNKNOWN_STATIONS_SQL,
        "check_name_length": CHECK_NAME_LENGTH_SQL,
        "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
        "quarantine_rejected_readings": QUARANTINE_REJECTED_READINGS_SQL,
        "duplicate_file_loads": DUPLICATE_FILE_LOADS_SQL,
        "load_latency_report": LOAD_LATENCY_REPORT_SQL,
        "station_dimension_conflicts": STATION_DIMENSION_CONFLICTS_SQL,
        "bike_count_mismatches": BIKE_COUNT_MISMATCHES_SQL,
        "capacity_violations": CAPACITY_VIOLATIONS_SQL,
        "current_station_status": CURRENT_STATION_STATUS_SQL,
        "availability_as_of": AVAILABILITY_AS_OF_SQL,
        "daily_station_summary": DAILY_STATION_SUMMARY_SQL,
        "network_totals_10min": NETWORK_TOTALS_10MIN_SQL,
        "empty_full_slots": EMPTY_FULL_SLOTS_SQL,
        "station_turnover": STATION_TURNOVER_SQL,
        "busiest_stations_daily": BUSIEST_STATIONS_DAILY_SQL,
        "station_occupancy_daily": STATION_OCCUPANCY_DAILY_SQL,
        "service_flag_uptime": SERVICE_FLAG_UPTIME_SQL,
        "outage_sessions": OUTAGE_SESSIONS_SQL,
        "hourly_profile": HOURLY_PROFILE_SQL,
        "weekday_weekend_profile": WEEKDAY_WEEKEND_PROFILE_SQL,
        "availability_anomalies": AVAILABILITY_ANOMALIES_SQL,
    }
)

# ---------------------------------------------------------------------------
# Snapshot documents.

_ARCHIVE_READINGS = """
docs AS (
  SELECT source_file, body FROM status_snapshots
  WHERE json_valid(body)
    AND json_type(body, '$.lastUpdatedOther') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.data.stations') = 'ARRAY'
),
archive_entries AS (
  SELECT source_file, CAST(json_extract(body, '$.lastUpdatedOther') AS BIGINT) AS snapshot_epoch,
    unnest(json_extract(body, '$.data.stations[*]')) AS e
  FROM docs
),
archive_readings AS (
  SELECT
    source_file,
    TRY_CAST(json_extract_string(e, '$.station_id') AS BIGINT) AS station_id,
    snapshot_epoch AS last_reported,
    TRY_CAST(json_extract_string(e, '$.num_bikes_available') AS BIGINT) AS num_bikes_available,
    TRY_CAST(json_extract_string(e, '$.num_docks_available') AS BIGINT) AS num_docks_available,
    CAST(json_extract(e, '$.num_bikes_available_types') AS VARCHAR) AS num_bikes_available_types,
    json_extract_string(e, '$.is_installed') AS is_installed,
    json_extract_string(e, '$.is_renting') AS is_renting,
    json_extract_string(e, '$.is_returning') AS is_returning
  FROM archive_entries
)"""

_ARCHIVE_STAGED = STAGED_READINGS_TEMPLATE.format(source="archive_readings", passthrough="1 AS one")

SNAPSHOTS_TO_PROFILE_SQL = (
    "WITH "
    + _ARCHIVE_READINGS
    + ","
    + _ARCHIVE_STAGED
    + ","
    + BUCKET_MEANS_CTE
    + ","
    + DAILY_PROFILE_TAIL
)

_COMBINED_READINGS = """
combined AS (
  SELECT station_id, last_reported, num_bikes_available, num_docks_available,
    num_bikes_available_types, is_installed, is_renting, is_returning
  FROM status_readings
  UNION ALL
  SELECT station_id, last_reported, num_bikes_available, num_docks_available,
    num_bikes_available_types, is_installed, is_renting, is_returning
  FROM archive_readings
)"""

SERIES_FROM_ARCHIVE_AND_FILES_SQL = (
    "WITH "
    + _ARCHIVE_READINGS
    + ","
    + _COMBINED_READINGS
    + ","
    + STAGED_READINGS_TEMPLATE.format(source="combined", passthrough="1 AS one")
    + ","
    + BUCKET_MEANS_CTE
    + """
SELECT f.station_id, i.name, i.lat, i.lon, f.bucket_ts, f.mechanical, f.ebike, f.docks
FROM filled f LEFT JOIN station_info i ON i.station_id = f.station_id"""
)

REPORT_LAG_BY_STATION_SQL = (
    "WITH "
    + _ARCHIVE_READINGS
    + """,
lags AS (
  SELECT TRY_CAST(json_extract_string(e, '$.station_id') AS BIGINT) AS station_id,
    snapshot_epoch, TRY_CAST(json_extract_string(e, '$.last_reported') AS BIGINT) AS lr
  FROM archive_entries
)
SELECT station_id, count(*) AS entries, avg(snapshot_epoch - lr) AS mean_lag_s,
  max(snapshot_epoch - lr) AS max_lag_s,
  count(*) FILTER (WHERE snapshot_epoch - (((snapshot_epoch % 600) + 600) % 600)
                      <> lr - (((lr % 600) + 600) % 600)) AS moved_entries
FROM lags WHERE station_id IS NOT NULL AND lr IS NOT NULL GROUP BY station_id"""
)

SNAPSHOT_FIELD_INVENTORY_SQL = """
WITH docs AS (
  SELECT source_file, body FROM status_snapshots
  WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'
),
elements AS (
  SELECT source_file, unnest(json_extract(body, '$.data.stations[*]')) AS e FROM docs
),
fields AS (
  SELECT source_file, e, unnest(json_keys(e)) AS field_name
  FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT field_name, count(*) AS elements,
  count(*) FILTER (WHERE json_type(e, '$."' || field_name || '"') = 'NULL') AS null_elements,
  count(DISTINCT source_file) AS documents
FROM fields GROUP BY field_name"""

BACKFILL_SNAPSHOT_ARCHIVE_SQL = """
SELECT source_file,
  CASE WHEN ok THEN source_file || 'l' END AS output_file,
  CASE WHEN ok THEN CAST(json_array_length(CASE WHEN ok THEN body END, '$.data.stations') AS BIGINT) END
    AS stations_written
FROM (
  SELECT source_file, body,
    CASE WHEN json_valid(body) THEN
      coalesce(json_type(body, '$.lastUpdatedOther') IN ('UBIGINT', 'BIGINT')
        AND json_type(body, '$.data.stations') = 'ARRAY', false)
    ELSE false END AS ok
  FROM status_snapshots)"""

REFERENCE_SQL.update(
    {
    }
)

# ---------------------------------------------------------------------------
# Tables, dimension and elevation.

REFRESH_STATION_FILE_SQL = """
SELECT station_id, stationCode, name, lat, lon, capacity FROM station_info"""

BOOTSTRAP_STATION_TABLE_SQL = """
SELECT * FROM (
  SELECT station_id, TRY_CAST(trim(stationCode) AS BIGINT) AS station_code, name AS station_name,
    lat AS station_latitude, lon AS station_longitude, capacity AS station_capacity
  FROM station_info)
WHERE station_id IS NOT NULL AND station_code IS NOT NULL AND station_name IS NOT NULL
  AND station_latitude IS NOT NULL AND station_longitude IS NOT NULL
  AND station_capacity IS NOT NULL"""

COMPACT_STAGED_READINGS_SQL = (
    _WITH + f"\nSELECT {STAGED_COLUMNS}, CAST(reported_at AS DATE) AS reading_date FROM staged"
)

UPSERT_STATION_DIMENSION_SQL = """
SELECT station_id, stationCode, name, lat, lon, capacity, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY loaded_at DESC) AS r
  FROM station_info)
WHERE r = 1"""

STATION_ATTRIBUTE_HISTORY_SQL = """
WITH loads AS (
  SELECT DISTINCT station_id, stationCode, name, lat, lon, capacity, loaded_at FROM station_info
),
marked AS (
  SELECT *, lag({'c': stationCode, 'n': name, 'a': lat, 'o': lon, 'k': capacity})
      OVER (PARTITION BY station_id ORDER BY loaded_at) AS prev
  FROM loads
),
starts AS (
  SELECT * FROM marked
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM {'c': stationCode, 'n': name, 'a': lat, 'o': lon, 'k': capacity}
)
SELECT station_id, stationCode, name, lat, lon, capacity, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY station_id ORDER BY loaded_at) AS valid_to
FROM starts"""

_CELLS = """
cells AS (
  SELECT round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18)), 2) AS clat,
    round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 18)), 2) AS clon,
    avg(elevation_m) AS elevation_m
  FROM elevation_points GROUP BY ALL
),
station_elevation AS (
  SELECT s.station_id, s.lat, s.lon, c.elevation_m
  FROM station_info s LEFT JOIN cells c
    ON c.clat = round(CAST(CAST(s.lat AS VARCHAR) AS DECIMAL(38, 18)), 2)
   AND c.clon = round(CAST(CAST(s.lon AS VARCHAR) AS DECIMAL(38, 18)), 2)
)"""

ENRICH_WITH_ELEVATION_SQL = "WITH " + _CELLS + "\nSELECT * FROM station_elevation"

AVAILABILITY_BY_ELEVATION_SQL = (
    _WITH_SERIES
    + ","
    + _CELLS
    + """,
per_station AS (
  SELECT station_id, floor(avg(elevation_m) / 10) * 10 AS band_m
  FROM station_elevation GROUP BY station_id HAVING avg(elevation_m) IS NOT NULL
)
SELECT CAST(p.band_m AS DOUBLE) AS band_m, count(DISTINCT f.station_id) AS stations,
  avg(f.mechanical + f.ebike) AS bikes_avg
FROM filled f JOIN per_station p USING (station_id)
WHERE f.mechanical + f.ebike IS NOT NULL
GROUP BY p.band_m"""
)

REFERENCE_SQL.update(
    {
    }
)

# Landed lines keep each station's own report time; documents only need a
# station array.
_STATION_TIME_READINGS = """
station_docs AS (
  SELECT source_file, body FROM status_snapshots
  WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'
),
station_time_entries AS (
  SELECT unnest(json_extract(body, '$.data.stations[*]')) AS e FROM station_docs
),
station_time_readings AS (
  SELECT
    TRY_CAST(json_extract_string(e, '$.station_id') AS BIGINT) AS station_id,
    TRY_CAST(json_extract_string(e, '$.last_reported') AS BIGINT) AS last_reported,
    TRY_CAST(json_extract_string(e, '$.num_bikes_available') AS BIGINT) AS num_bikes_available,
    TRY_CAST(json_extract_string(e, '$.num_docks_available') AS BIGINT) AS num_docks_available,
    CAST(json_extract(e, '$.num_bikes_available_types') AS VARCHAR) AS num_bikes_available_types,
    json_extract_string(e, '$.is_installed') AS is_installed,
    json_extract_string(e, '$.is_renting') AS is_renting,
    json_extract_string(e, '$.is_returning') AS is_returning
  FROM station_time_entries
)"""

DAG_SNAPSHOTS_TO_SERIES_SQL = (
    "WITH "
    + _STATION_TIME_READINGS
    + ","
    + STAGED_READINGS_TEMPLATE.format(source="station_time_readings", passthrough="1 AS one")
    + ","
    + BUCKET_MEANS_CTE
    + """
SELECT f.station_id, i.name, i.lat, i.lon, f.bucket_ts, f.mechanical, f.ebike, f.docks
FROM filled f LEFT JOIN station_info i ON i.station_id = f.station_id"""
)

# ---------------------------------------------------------------------------
# Further reports.

EMPTY_SPELLS_SQL = (
    _WITH_SERIES
    + """,
empty AS (
  SELECT station_id, bucket_ts,
    CAST(epoch(bucket_ts) / 600 AS BIGINT)
      - row_number() OVER (PARTITION BY station_id ORDER BY bucket_ts) AS run
  FROM filled WHERE mechanical + ebike = 0
)
SELECT station_id, min(bucket_ts) AS spell_start, max(bucket_ts) AS spell_end, count(*) AS buckets
FROM empty GROUP BY station_id, run"""
)

ZONE_TOTALS_10MIN_SQL = (
    _WITH
    + """
SELECT regexp_extract(source_file, '^([^/]*)/', 1) AS zone, bucket_ts, count(*) AS readings,
  count(DISTINCT station_id) AS stations, avg(mechanical + ebike) AS bikes_avg
FROM staged WHERE station_id IS NOT NULL AND bucket_ts IS NOT NULL
GROUP BY ALL"""
)

EBIKE_SHARE_DAILY_SQL = (
    _WITH_SERIES
    + """
SELECT station_id, CAST(bucket_ts AS DATE) AS day, count(*) AS buckets,
  sum(ebike) / nullif(sum(mechanical + ebike), 0) AS ebike_share
FROM filled WHERE mechanical + ebike IS NOT NULL GROUP BY ALL"""
)

REFERENCE_SQL.update(
    {
        "empty_spells": EMPTY_SPELLS_SQL,
        "zone_totals_10min": ZONE_TOTALS_10MIN_SQL,
        "ebike_share_daily": EBIKE_SHARE_DAILY_SQL,
    }
)

STATION_PROFILE_DRIFT_SQL = (
    _WITH_SERIES
    + """,
last_day AS (SELECT CAST(max(bucket_ts) AS DATE) AS end_day FROM filled),
aged AS (
  SELECT station_id, strftime(bucket_ts, '%H:%M:%S') AS time_of_day,
    mechanical + ebike AS bikes,
    date_diff('day', CAST(bucket_ts AS DATE), end_day) AS age
  FROM filled, last_day
  WHERE mechanical + ebike IS NOT NULL
),
slots AS (
  SELECT station_id, time_of_day,
    avg(bikes) FILTER (WHERE age < 7) AS this_week,
    avg(bikes) FILTER (WHERE age >= 7) AS last_week
  FROM aged WHERE age BETWEEN 0 AND 13
  GROUP BY station_id, time_of_day
)
SELECT station_id, count(*) AS slots,
  avg(this_week) AS this_week_bikes, avg(last_week) AS last_week_bikes,
  avg(abs(this_week - last_week)) AS mean_abs_change,
  sqrt(avg((this_week - last_week) * (this_week - last_week))) AS rms_change
FROM slots WHERE this_week IS NOT NULL AND last_week IS NOT NULL
GROUP BY station_id"""
)

REFERENCE_SQL["station_profile_drift"] = STATION_PROFILE_DRIFT_SQL

REFRESH_MARTS_SQL = (
    _WITH_SERIES
    + ","
    + SERIES_AND_PROFILE_CTES
    + """
SELECT 'availability_series' AS table_name, count(*) AS row_count FROM series
UNION ALL
SELECT 'daily_profile' AS table_name, count(*) AS row_count FROM profile"""
)

REFERENCE_SQL["refresh_marts"] = REFRESH_MARTS_SQL

REBALANCING_CELLS_SQL = (
    _WITH_SERIES
    + """,
slots AS (
  SELECT station_id, strftime(bucket_ts, '%H:%M:%S') AS time_of_day,
    avg(CASE WHEN mechanical + ebike IS NOT NULL THEN CAST(mechanical + ebike = 0 AS DOUBLE) END) AS empty_share,
    avg(CASE WHEN docks IS NOT NULL THEN CAST(docks = 0 AS DOUBLE) END) AS full_share
  FROM filled GROUP BY ALL
),
position AS (
  SELECT station_id, arg_max({'lat': lat, 'lon': lon}, {'t': loaded_at, 'a': lat, 'o': lon}) AS p
  FROM station_info WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY station_id
),
cells AS (
  SELECT station_id,
    round(CAST(CAST(p.lat AS VARCHAR) AS DECIMAL(38, 18)), 2) AS cell_lat,
    round(CAST(CAST(p.lon AS VARCHAR) AS DECIMAL(38, 18)), 2) AS cell_lon
  FROM position
),
per_cell AS (
  SELECT cell_lat, cell_lon, time_of_day, count(*) AS stations,
    count(*) FILTER (WHERE empty_share > 0.5) AS empty_stations,
    count(*) FILTER (WHERE full_share > 0.5) AS full_stations
  FROM slots JOIN cells USING (station_id)
  GROUP BY ALL
)
SELECT CAST(cell_lat AS DOUBLE) AS cell_lat, CAST(cell_lon AS DOUBLE) AS cell_lon, time_of_day,
  stations, empty_stations, full_stations
FROM per_cell WHERE empty_stations > 0 AND full_stations > 0"""
)

REFERENCE_SQL["rebalancing_cells"] = REBALANCING_CELLS_SQL

MISSING_POLLS_SQL = r"""
WITH polled AS (
  SELECT DISTINCT split_part(source_file, '/', 1) AS zone,
    time_bucket(INTERVAL 10 MINUTE, strptime(regexp_extract(source_file, '(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.jsonl$', 1), '%Y-%m-%d_%H-%M-%S')) AS t
  FROM status_readings WHERE regexp_matches(source_file, '\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.jsonl$')
), following AS (
  SELECT zone, t, lead(t) OVER (PARTITION BY zone ORDER BY t) AS n FROM polled
)
SELECT zone, t + INTERVAL 10 MINUTE AS gap_start, n - INTERVAL 10 MINUTE AS gap_end,
  CAST(epoch(n - t) AS BIGINT) // 600 - 1 AS missing_polls
FROM following WHERE n > t + INTERVAL 10 MINUTE"""

REFERENCE_SQL["missing_polls"] = MISSING_POLLS_SQL

CONSOLIDATE_READINGS_SQL = (
    r"""
WITH landed_files AS (
  SELECT source_file, min(loaded_at) AS loaded_at, split_part(source_file, '/', 1) AS zone,
    try_strptime(regexp_extract(source_file, '(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.[^./]+$', 1), '%Y-%m-%d_%H-%M-%S') AS polled_at
  FROM status_readings GROUP BY source_file
), archived_files AS (
  SELECT source_file, body, split_part(source_file, '/', 1) AS zone,
    try_strptime(regexp_extract(source_file, '(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.[^./]+$', 1), '%Y-%m-%d_%H-%M-%S') AS polled_at
  FROM status_snapshots WHERE json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'
), elements AS (
  SELECT source_file, polled_at, unnest(json_extract(body, '$.data.stations[*]')) AS e
  FROM archived_files a
  WHERE polled_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM landed_files l WHERE l.zone = a.zone
      AND time_bucket(INTERVAL 10 MINUTE, l.polled_at) = time_bucket(INTERVAL 10 MINUTE, a.polled_at))
), lines AS (
  SELECT source_file, 'landed' AS origin, polled_at, station_id, num_docks_available, num_bikes_available_types,
    0 AS last_reported, NULL::VARCHAR AS is_installed, NULL::VARCHAR AS is_renting, NULL::VARCHAR AS is_returning
  FROM status_readings JOIN landed_files USING (source_file, loaded_at) WHERE polled_at IS NOT NULL
  UNION ALL
  SELECT source_file, 'archive', polled_at, TRY_CAST(json_extract_string(e, '$.station_id') AS BIGINT),
    TRY_CAST(json_extract_string(e, '$.num_docks_available') AS BIGINT),
    CAST(json_extract(e, '$.num_bikes_available_types') AS VARCHAR), 0, NULL, NULL, NULL
  FROM elements
),"""
    + STAGED_READINGS_TEMPLATE.format(source="lines", passthrough="source_file, origin, polled_at")
    + """
SELECT source_file, origin, polled_at, station_id, mechanical, ebike, docks FROM staged"""
)

CHECK_MARTS_SQL = (
    _WITH_SERIES
    + ","
    + SERIES_AND_PROFILE_CTES
    + """
SELECT 'series_null_key' AS test_name, count(*) AS failures FROM series WHERE station_id IS NULL OR bucket_ts IS NULL
UNION ALL
SELECT 'series_repeated_key', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) AS n FROM series GROUP BY station_id, bucket_ts)
UNION ALL
SELECT 'series_missing_bucket', coalesce(sum(n), 0)::BIGINT FROM (
  SELECT epoch(max(bucket_ts) - min(bucket_ts)) / 600 + 1 - count(DISTINCT bucket_ts) AS n FROM series GROUP BY station_id)
UNION ALL
SELECT 'series_unknown_station', count(*) FROM series s WHERE NOT EXISTS (FROM station_info i WHERE i.station_id = s.station_id)
UNION ALL
SELECT 'profile_repeated_key', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) AS n FROM profile GROUP BY station_id, time_of_day)
UNION ALL
SELECT 'profile_missing_slot', coalesce(sum(n), 0)::BIGINT FROM (
  SELECT 144 - count(DISTINCT time_of_day) AS n FROM profile GROUP BY station_id)"""
)

REFERENCE_SQL["test_marts"] = CHECK_MARTS_SQL

# All pairs of stations are compared.
EMPTY_WITHOUT_ALTERNATIVE_SQL = (
    _WITH_SERIES
    + """,
position AS (
  SELECT station_id, arg_max({'lat': lat, 'lon': lon}, {'t': loaded_at, 'a': lat, 'o': lon}) AS p
  FROM station_info WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY station_id
),
near AS (
  SELECT a.station_id, b.station_id AS other FROM position a, position b
  WHERE a.station_id <> b.station_id AND 2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.p.lat - a.p.lat) / 2) ** 2
    + cos(radians(a.p.lat)) * cos(radians(b.p.lat)) * sin(radians(b.p.lon - a.p.lon) / 2) ** 2))) <= 500
),
helped AS (
  SELECT DISTINCT n.station_id, f.bucket_ts FROM near n JOIN filled f ON f.station_id = n.other
  WHERE f.mechanical + f.ebike >= 1
)
SELECT f.station_id, CAST(f.bucket_ts AS DATE) AS day, count(*) AS empty_buckets,
  count(*) FILTER (WHERE h.station_id IS NULL) AS stranded_buckets
FROM filled f JOIN position USING (station_id)
LEFT JOIN helped h ON h.station_id = f.station_id AND h.bucket_ts = f.bucket_ts
WHERE f.mechanical + f.ebike = 0 GROUP BY ALL"""
)

REFERENCE_SQL["empty_without_alternative"] = EMPTY_WITHOUT_ALTERNATIVE_SQL

LOAD_KEYED_STATUS_SQL = (
    _WITH
    + """,
complete AS (
  SELECT *, num_bikes_available::BIGINT AS bikes FROM staged_all
  WHERE station_id IN (SELECT station_id FROM station_info) AND reported_at IS NOT NULL AND num_bikes_available IS NOT NULL
    AND docks IS NOT NULL AND mechanical IS NOT NULL AND ebike IS NOT NULL
    AND is_installed IS NOT NULL AND is_renting IS NOT NULL AND is_returning IS NOT NULL
)
SELECT DISTINCT ON (station_id, reported_at) station_id, reported_at AS last_reported, bikes AS num_bikes_available,
  docks AS num_docks_available, mechanical AS num_bikes_available_mechanical, ebike AS num_bikes_available_ebike,
  is_installed, is_renting, is_returning
FROM complete ORDER BY station_id, reported_at, loaded_at, record_id"""
)

REFERENCE_SQL["load_keyed_status"] = LOAD_KEYED_STATUS_SQL

# Every other moment is looked up by a join of its own.
FORECAST_FEATURES_SQL = (
    _WITH_SERIES
    + ","
    + _CELLS
    + """,
observed AS (SELECT station_id, bucket_ts, mechanical + ebike AS bikes, docks FROM bucket_means),
elevation AS (SELECT station_id, avg(elevation_m) AS elevation_m FROM station_elevation GROUP BY station_id)
SELECT o.station_id, o.bucket_ts, o.bikes, o.docks, h.bikes AS bikes_1h_ago, d.bikes AS bikes_1d_ago, w.bikes AS bikes_7d_ago,
  (SELECT avg(u.bikes) FROM observed u WHERE u.station_id = o.station_id AND u.bucket_ts < o.bucket_ts
    AND u.bucket_ts::TIME = o.bucket_ts::TIME) AS usual_bikes,
  (SELECT max(i.capacity) FROM station_info i WHERE i.station_id = o.station_id AND i.loaded_at = (
    SELECT max(j.loaded_at) FROM station_info j WHERE j.station_id = o.station_id AND j.loaded_at::TIMESTAMP <= o.bucket_ts)) AS capacity,
  e.elevation_m, n.bikes AS bikes_next_hour
FROM observed o
LEFT JOIN observed h ON h.station_id = o.station_id AND h.bucket_ts = o.bucket_ts - INTERVAL 1 HOUR
LEFT JOIN observed d ON d.station_id = o.station_id AND d.bucket_ts = o.bucket_ts - INTERVAL 1 DAY
LEFT JOIN observed w ON w.station_id = o.station_id AND w.bucket_ts = o.bucket_ts - INTERVAL 7 DAY
LEFT JOIN observed n ON n.station_id = o.station_id AND n.bucket_ts = o.bucket_ts + INTERVAL 1 HOUR
LEFT JOIN elevation e ON e.station_id = o.station_id"""
)

REFERENCE_SQL["forecast_features"] = FORECAST_FEATURES_SQL


def _series_loaded_before(night: int) -> str:
    """The filled series of what was loaded before a night of March 2025."""
    readings = f"(SELECT * FROM status_readings WHERE loaded_at < TIMESTAMPTZ '2025-03-{night:02d} 00:00:00+00')"
    staged = STAGED_READINGS_TEMPLATE.format(source=readings, passthrough="loaded_at")
    return f"(WITH {staged},{BUCKET_MEANS_CTE} SELECT * FROM filled)"


_NIGHTLY_ROW = """
SELECT TIMESTAMP '2025-03-{night:02d}' AS run_at, count(p.station_id) AS published_buckets,
  count(*) FILTER (WHERE p.station_id IS NOT NULL AND (
    abs(p.mechanical - f.mechanical) > 0.000001 OR abs(p.ebike - f.ebike) > 0.000001 OR abs(p.docks - f.docks) > 0.000001
    OR (p.docks IS NULL) <> (f.docks IS NULL))) AS revised_buckets,
  count(*) FILTER (WHERE p.station_id IS NULL AND f.bucket_ts < TIMESTAMP '2025-03-{night:02d}') AS missing_buckets,
  avg(abs(f.mechanical + f.ebike - p.mechanical - p.ebike)) AS mean_abs_revision
FROM filled f LEFT JOIN {published} p ON p.station_id = f.station_id AND p.bucket_ts = f.bucket_ts"""

# A whole series is built for each night and compared with the final one.
NIGHTLY_SERIES_REVISIONS_SQL = _WITH_SERIES + "\nUNION ALL".join(
    _NIGHTLY_ROW.format(night=night, published=_series_loaded_before(night)) for night in range(7, 18)
)

REFERENCE_SQL["nightly_series_revisions"] = NIGHTLY_SERIES_REVISIONS_SQL
