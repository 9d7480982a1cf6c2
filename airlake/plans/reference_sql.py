"""Reference SQL for the jobs, written independently for DuckDB.

Each constant states in plain SQL what one job returns, over the landed
tables registered as views under their own names (``daily_feed``,
``hourly_feed``, ``archive_feed``, ``api_responses``, ``aqi_bands``,
``band_ranges``, ``city_aliases``). The test suite runs these in DuckDB and
compares them with the Spark jobs. They formulate the same rules differently
on purpose (window running means instead of pre-aggregation, range joins
instead of expression lookups) so that they check the Spark plans rather than
repeat them.
"""

from __future__ import annotations

_NUM = r"[0-9]*\.?[0-9]+"
_TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _field(x: str, n: int) -> str:
    part = _strip(f"split_part({x}, '-', {n})")
    return f"NULLIF(lower(regexp_replace({part}, '\\s+', ' ', 'g')), '')"


def _day(x: str) -> str:
    return (
        f"COALESCE(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}{_TIME}') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%d-%m-%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME}') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def _reading(x: str, scale: int) -> str:
    if scale == 0:
        return f"CASE WHEN regexp_full_match({x}, '{_NUM}') THEN round(CAST({x} AS DOUBLE), 0) END"
    return (
        f"CASE WHEN regexp_full_match({x}, '{_NUM}') "
        f"THEN CAST(round(TRY_CAST({x} AS DECIMAL(38, 10)), {scale}) AS DOUBLE) END"
    )


def _round_avg(x: str, scale: int) -> str:
    if scale == 0:
        return f"round(avg({x}), 0)"
    return f"CAST(round(CAST(avg({x}) AS DECIMAL(38, 10)), {scale}) AS DOUBLE)"


def _file_name(x: str, suffix: str) -> str:
    pat = suffix.replace(".", "\\.")
    return f"CASE WHEN regexp_full_match(lower({x}), '.*{pat}') THEN regexp_extract(lower({x}), '^(.*){pat}$', 1) END"


_DAILY = ("pm25", "pm10", "no2", "nh3", "so2", "co", "o3")


def _scale(p: str) -> int:
    return 1 if p == "co" else 0


def _bound(x: str) -> str:
    return f"CASE WHEN regexp_full_match(CAST({x} AS VARCHAR), '{_NUM}') THEN CAST({x} AS DOUBLE) END"


_BAND_P = ("pm25", "pm10", "no2", "so2", "o3", "co", "nh3", "pb")

CLEAN_BREAKPOINTS_SQL = (
    "SELECT aqi_category, CAST(aqi_min AS INTEGER) AS aqi_min, CAST(aqi_max AS INTEGER) AS aqi_max, "
    + ", ".join(f"{_bound(f'{p}_{e}')} AS {p}_{e}" for p in _BAND_P for e in ("min", "max"))
    + " FROM aqi_bands"
)

CLEAN_DAILY_READINGS_SQL = (
    f"SELECT {_file_name('source_file', '_combined.csv')} AS city, "
    + _strip("split_part(location, '-', 1)")
    + " AS loc, "
    + f"{_field('location', 2)} AS station, {_day('timestamp_text')} AS date, "
    + ", ".join(f"{_reading(p, _scale(p))} AS {p}" for p in _DAILY)
    + " FROM daily_feed"
)

HOURLY_DAILY_MEANS_SQL = f"""
WITH h AS (
  SELECT {_file_name('source_file', '_hourly.csv')} AS city, {_day('obs_text')} AS date,
         {_reading('pm25', 0)} AS pm25, {_reading('pm10', 0)} AS pm10, {_reading('no2', 0)} AS no2,
         {_reading('ozone', 0)} AS o3, {_reading('so2', 0)} AS so2, {_reading('co', 1)} AS co
  FROM hourly_feed)
SELECT city, date, {_round_avg('pm25', 0)} AS pm25_hourly, {_round_avg('pm10', 0)} AS pm10_hourly,
       {_round_avg('no2', 0)} AS no2_hourly, {_round_avg('o3', 0)} AS o3_hourly,
       {_round_avg('so2', 0)} AS so2_hourly, {_round_avg('co', 1)} AS co_hourly
FROM h WHERE date IS NOT NULL AND city IS NOT NULL GROUP BY city, date
"""

ARCHIVE_DAILY_MEANS_SQL = f"""
WITH a AS (
  SELECT COALESCE(al.city, n.name) AS city, n.date, n.pm25, n.pm10, n.no2, n.o3, n.so2, n.co
  FROM (SELECT {_file_name('source_file', '_aqi_dataset.csv')} AS name, {_day('obs_text')} AS date,
               {_reading('pm25', 0)} AS pm25, {_reading('pm10', 0)} AS pm10, {_reading('no2', 0)} AS no2,
               {_reading('o3', 0)} AS o3, {_reading('so2', 0)} AS so2, {_reading('co', 1)} AS co
        FROM archive_feed) n
  LEFT JOIN (SELECT lower(alias) AS alias, lower(city) AS city FROM city_aliases) al ON n.name = al.alias)
SELECT city, date, {_round_avg('pm25', 0)} AS pm25_final, {_round_avg('pm10', 0)} AS pm10_final,
       {_round_avg('no2', 0)} AS no2_final, {_round_avg('o3', 0)} AS o3_final,
       {_round_avg('so2', 0)} AS so2_final, {_round_avg('co', 1)} AS co_final
FROM a WHERE date IS NOT NULL AND city IS NOT NULL GROUP BY city, date
"""

_BACKFILL_CTES = f"""
cd AS ({CLEAN_DAILY_READINGS_SQL}),
hm AS ({HOURLY_DAILY_MEANS_SQL}),
am AS ({ARCHIVE_DAILY_MEANS_SQL}),
bf AS (
  SELECT d.city, d.loc, d.station, d.date,
         COALESCE(d.pm25, h.pm25_hourly, a.pm25_final) AS pm25,
         CASE WHEN d.pm25 IS NOT NULL THEN 'daily' WHEN h.pm25_hourly IS NOT NULL THEN 'hourly'
              WHEN a.pm25_final IS NOT NULL THEN 'archive' END AS source
  FROM cd d
  LEFT JOIN hm h ON d.city = h.city AND d.date = h.date
  LEFT JOIN am a ON d.city = a.city AND d.date = a.date
  WHERE d.date IS NOT NULL),
imp AS (
  SELECT city, loc, station, date,
         CASE WHEN pm25 IS NULL THEN round(run_mean, 0) ELSE pm25 END AS pm25,
         CASE WHEN pm25 IS NULL AND run_mean IS NOT NULL THEN 'imputed' ELSE source END AS source
  FROM (SELECT *, avg(pm25) OVER (PARTITION BY city, station ORDER BY date
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_mean
        FROM bf)),
cb AS ({CLEAN_BREAKPOINTS_SQL}),
silver AS (
  SELECT i.city, i.loc, i.station, i.date, i.pm25,
         round((b.aqi_max - b.aqi_min) / NULLIF(b.pm25_max - b.pm25_min, 0) * (i.pm25 - b.pm25_min) + b.aqi_min, 0) AS aqi_pm25,
         b.aqi_category, b.aqi_min, b.aqi_max, b.pm25_min, b.pm25_max
  FROM imp i LEFT JOIN cb b ON i.pm25 BETWEEN b.pm25_min AND b.pm25_max)
"""

WITH_SILVER = "WITH " + _BACKFILL_CTES

BACKFILL_FROM_HOURLY_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL}), hm AS ({HOURLY_DAILY_MEANS_SQL})
SELECT d.city, d.loc, d.station, d.date, COALESCE(d.pm25, h.pm25_hourly) AS pm25,
       CASE WHEN d.pm25 IS NOT NULL THEN 'daily' WHEN h.pm25_hourly IS NOT NULL THEN 'hourly' END AS source
FROM cd d LEFT JOIN hm h ON d.city = h.city AND d.date = h.date WHERE d.date IS NOT NULL
"""

BACKFILL_CASCADE_SQL = WITH_SILVER + "SELECT city, loc, station, date, pm25, source FROM bf"

IMPUTE_EXPANDING_MEAN_SQL = WITH_SILVER + "SELECT city, loc, station, date, pm25, source FROM imp"

BUILD_SILVER_DAILY_INDEX_SQL = WITH_SILVER + (
    "SELECT city, loc, station, date, pm25, aqi_pm25, aqi_category, aqi_min, aqi_max, pm25_min, pm25_max FROM silver"
)

BACKFILL_SOURCE_COUNTS_SQL = WITH_SILVER + """
SELECT city, count(*) AS n_rows,
       count(*) FILTER (WHERE source = 'daily') AS n_daily,
       count(*) FILTER (WHERE source = 'hourly') AS n_hourly,
       count(*) FILTER (WHERE source = 'archive') AS n_archive,
       count(*) FILTER (WHERE source = 'imputed') AS n_imputed,
       count(*) FILTER (WHERE pm25 IS NULL) AS n_missing
FROM imp GROUP BY city
"""

CITY_MONTHLY_INDEX_SQL = WITH_SILVER + """,
m AS (SELECT city, strftime(date, '%m-%Y') AS month, CAST(date_trunc('month', min(date)) AS DATE) AS month_start,
             round(avg(aqi_pm25), 0) AS avg_aqi
      FROM silver GROUP BY city, strftime(date, '%m-%Y'))
SELECT m.city, m.month, m.month_start, m.avg_aqi, b.aqi_category
FROM m LEFT JOIN cb b ON m.avg_aqi BETWEEN b.aqi_min AND b.aqi_max
"""

BUILD_GOLD_MONTHLY_SQL = WITH_SILVER + """,
m AS (SELECT loc, strftime(date, '%m-%Y') AS month, round(avg(aqi_pm25), 0) AS avg_aqi
      FROM silver GROUP BY loc, strftime(date, '%m-%Y'))
SELECT m.loc, m.month, m.avg_aqi, b.aqi_category
FROM m LEFT JOIN cb b ON m.avg_aqi BETWEEN b.aqi_min AND b.aqi_max
"""

DAILY_SUMMARY_SQL = WITH_SILVER + """
SELECT city, date, count(*) AS n_rows, count(pm25) AS n_pm25, min(pm25) AS min_pm25, avg(pm25) AS avg_pm25,
       max(pm25) AS max_pm25, avg(aqi_pm25) AS avg_aqi, max(aqi_pm25) AS max_aqi
FROM silver GROUP BY city, date
"""

CITY_MONTH_TREND_SQL = WITH_SILVER + """,
m AS (SELECT city, CAST(date_trunc('month', date) AS DATE) AS month_start, round(avg(aqi_pm25), 0) AS avg_aqi
      FROM silver GROUP BY 1, 2)
SELECT m.city, m.month_start, m.avg_aqi, p.avg_aqi AS prev_avg_aqi, m.avg_aqi - p.avg_aqi AS change
FROM m LEFT JOIN m p ON p.city = m.city AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
"""

RANK_STATIONS_SQL = WITH_SILVER + """,
s AS (SELECT city, CAST(year(date) AS INTEGER) AS year, station, avg(aqi_pm25) AS mean_aqi
      FROM silver WHERE station IS NOT NULL AND aqi_pm25 IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY city, year ORDER BY mean_aqi DESC) AS INTEGER) AS station_rank FROM s)
SELECT city, year, station, mean_aqi, station_rank FROM r WHERE station_rank <= 5
"""

THRESHOLD_ALERTS_SQL = WITH_SILVER + """,
d AS (SELECT city, station, date, max(aqi_pm25) AS max_aqi, count(*) FILTER (WHERE aqi_pm25 >= 301) AS n_rows
      FROM silver GROUP BY city, station, date)
SELECT d.city, d.station, d.date, d.max_aqi, b.aqi_category, d.n_rows
FROM d LEFT JOIN cb b ON d.max_aqi BETWEEN b.aqi_min AND b.aqi_max WHERE d.max_aqi >= 301
"""

_CITY_DAILY = """,
cdi AS (SELECT city, date, round(avg(aqi_pm25), 0) AS daily_aqi FROM silver GROUP BY city, date
        HAVING avg(aqi_pm25) IS NOT NULL)
"""

CATEGORY_DAY_COUNTS_SQL = WITH_SILVER + _CITY_DAILY + """
SELECT c.city, CAST(year(c.date) AS INTEGER) AS year, b.aqi_category, count(*) AS n_days
FROM cdi c JOIN cb b ON c.daily_aqi BETWEEN b.aqi_min AND b.aqi_max GROUP BY 1, 2, 3
"""

WORST_DAYS_TOP_K_SQL = WITH_SILVER + _CITY_DAILY + """
SELECT city, position, date, daily_aqi FROM (
  SELECT city, date, daily_aqi,
         CAST(row_number() OVER (PARTITION BY city ORDER BY daily_aqi DESC, date ASC) AS INTEGER) AS position
  FROM cdi) WHERE position <= 10
"""

POLLUTION_EPISODES_SQL = WITH_SILVER + """,
bad AS (SELECT city, station, date, max(aqi_pm25) AS day_max FROM silver WHERE station IS NOT NULL
        GROUP BY 1, 2, 3 HAVING max(aqi_pm25) >= 201),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, station ORDER BY date) AS INTEGER) AS grp FROM bad)
SELECT city, station, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(day_max) AS peak_aqi
FROM g GROUP BY city, station, grp HAVING count(*) >= 3
"""

REMAINING_MISSING_READINGS_SQL = WITH_SILVER + "SELECT city, loc, station, date FROM silver WHERE pm25 IS NULL"

DAILY_CITY_SERIES_SQL = WITH_SILVER + "SELECT city, date, avg(aqi_pm25) AS target FROM silver GROUP BY city, date"

CITY_MONTH_POLLUTANT_MEANS_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL})
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n_rows,
       avg(pm25) AS pm25, avg(pm10) AS pm10, avg(no2) AS no2, avg(nh3) AS nh3, avg(so2) AS so2,
       avg(co) AS co, avg(o3) AS o3
FROM cd WHERE date IS NOT NULL GROUP BY 1, 2
"""

FORMATTED_DAILY_REPORT_SQL = WITH_SILVER + """
SELECT city, station, strftime(date, '%d-%m-%Y') AS date_text,
       CASE WHEN pm25 IS NOT NULL THEN format('{:,.2f}', round(pm25, 2)) END AS pm25_text,
       CASE WHEN aqi_pm25 IS NOT NULL THEN format('{:,.2f}', round(aqi_pm25, 2)) END AS aqi_text,
       aqi_category
FROM silver
"""

# ---- API responses -----------------------------------------------------------

_OBS = "json_extract_string(payload, '$.observed_at')"


def _api_value(p: str) -> str:
    v = f"json_extract(payload, '$.pollutants.{p}')"
    s = f"json_extract_string(payload, '$.pollutants.{p}')"
    return (
        f"CASE WHEN json_type({v}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST({s} AS DOUBLE) >= 0 "
        f"THEN CAST({s} AS DOUBLE) "
        f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({s}, '{_NUM}') THEN CAST({s} AS DOUBLE) END"
    )


_API_CHECKED = f"""
chk AS (
  SELECT *,
    CASE WHEN NOT (json_valid(payload) AND ltrim(payload) LIKE '{{%') THEN 'malformed_json'
         WHEN json_extract_string(payload, '$.station_id') IS NULL
              OR json_extract_string(payload, '$.station_id') = '' THEN 'missing_station_id'
         WHEN NOT COALESCE(regexp_full_match({_OBS}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'), false)
              OR try_strptime({_OBS}, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_observed_at'
    END AS reason
  FROM api_responses),
parsed AS (
  SELECT response_id, batch_id, source_url, fetched_at, payload,
         json_extract_string(payload, '$.station_id') AS station_id,
         json_extract_string(payload, '$.station') AS station,
         lower(json_extract_string(payload, '$.city')) AS city,
         CAST(try_strptime({_OBS}, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS observed_at,
         CAST(COALESCE(TRY_CAST(json_extract(payload, '$.schema_version') AS INTEGER), 1) AS INTEGER) AS schema_version,
         {_api_value('pm25')} AS pm25, {_api_value('pm10')} AS pm10, {_api_value('no2')} AS no2,
         {_api_value('so2')} AS so2, {_api_value('co')} AS co, {_api_value('o3')} AS o3,
         {_api_value('nh3')} AS nh3
  FROM chk WHERE reason IS NULL),
newest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at DESC, response_id DESC) = 1)
"""

WITH_API = "WITH " + _API_CHECKED

INGEST_API_RESPONSES_SQL = WITH_API + "SELECT * FROM parsed"

QUARANTINE_API_RESPONSES_SQL = WITH_API + (
    "SELECT response_id, batch_id, fetched_at, reason FROM chk WHERE reason IS NOT NULL"
)

LOAD_HISTORY_SQL = WITH_API + """
SELECT c.batch_id, count(*) AS n_responses, count(p.response_id) AS n_parsed,
       count(*) - count(p.response_id) AS n_quarantined,
       min(c.fetched_at) AS first_fetched_at, max(c.fetched_at) AS last_fetched_at,
       min(p.observed_at) AS min_observed_at, max(p.observed_at) AS max_observed_at,
       count(*) FILTER (WHERE p.fetched_at > CAST(p.observed_at AS TIMESTAMPTZ) + INTERVAL 24 HOURS) AS n_late
FROM chk c LEFT JOIN parsed p ON p.response_id = c.response_id
GROUP BY c.batch_id
"""

READ_AS_OF_BATCH_SQL = WITH_API + """
SELECT station_id, observed_at, response_id, batch_id, fetched_at, pm25 FROM parsed WHERE batch_id <= 20200630
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at DESC, response_id DESC) = 1
"""

UPSERT_READINGS_SQL = WITH_API + """
SELECT station_id, observed_at, response_id, fetched_at, city, pm25, pm10, no2, so2, co, o3, nh3 FROM newest
"""

API_DAILY_INDEX_SQL = WITH_API + f""",
cb AS ({CLEAN_BREAKPOINTS_SQL}),
d AS (SELECT station_id, CAST(observed_at AS DATE) AS date,
             arg_max(city, (observed_at, response_id)) AS city, count(*) AS n_hours,
             round(avg(CAST(pm25 AS DECIMAL(28, 12))), 0) AS pm25
      FROM newest GROUP BY 1, 2)
SELECT d.station_id, d.date, d.city, d.n_hours, d.pm25,
       round((b.aqi_max - b.aqi_min) / NULLIF(b.pm25_max - b.pm25_min, 0) * (d.pm25 - b.pm25_min) + b.aqi_min, 0) AS aqi_pm25,
       b.aqi_category
FROM d LEFT JOIN cb b ON d.pm25 BETWEEN b.pm25_min AND b.pm25_max
"""

API_STATION_REGISTRY_SQL = WITH_API + """
SELECT station_id, arg_max(city, (fetched_at, response_id)) AS city,
       arg_max(station, (fetched_at, response_id)) AS station,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed,
       count(DISTINCT observed_at) AS n_observations, count(DISTINCT station) AS n_names,
       count(*) AS n_responses
FROM parsed GROUP BY station_id
"""

PAYLOAD_SCHEMA_DRIFT_SQL = WITH_API + """,
k AS (SELECT p.batch_id, unnest(json_keys(json_extract(p.payload, '$.pollutants'))) AS field
      FROM parsed p WHERE json_type(json_extract(p.payload, '$.pollutants')) = 'OBJECT'),
fb AS (SELECT field, min(batch_id) AS first_batch FROM k GROUP BY field),
b AS (SELECT batch_id, count(*) FILTER (WHERE schema_version = 1) AS n_v1,
             count(*) FILTER (WHERE schema_version = 2) AS n_v2 FROM parsed GROUP BY batch_id)
SELECT b.batch_id, b.n_v1, b.n_v2,
       COALESCE((SELECT list_sort(list(DISTINCT field)) FROM k WHERE k.batch_id = b.batch_id), []) AS fields,
       COALESCE((SELECT list_sort(list(field)) FROM fb WHERE fb.first_batch = b.batch_id), []) AS new_fields
FROM b
"""

# ---- coverage, quality and de-duplication -------------------------------------------

_FEED_ROWS = f"""
raw AS (
  SELECT 'daily' AS feed, {_file_name('source_file', '_combined.csv')} AS name, {_day('timestamp_text')} AS date, landed_at FROM daily_feed
  UNION ALL
  SELECT 'hourly', {_file_name('source_file', '_hourly.csv')}, {_day('obs_text')}, landed_at FROM hourly_feed
  UNION ALL
  SELECT 'archive', {_file_name('source_file', '_aqi_dataset.csv')}, {_day('obs_text')}, landed_at FROM archive_feed),
fr AS (
  SELECT r.feed, COALESCE(a.city, r.name) AS city, r.date, r.landed_at
  FROM raw r LEFT JOIN (SELECT lower(alias) AS alias, lower(city) AS city FROM city_aliases) a ON r.name = a.alias
  WHERE r.name IS NOT NULL)
"""

DISCOVER_FEEDS_SQL = "WITH " + _FEED_ROWS + """
SELECT city,
       count(*) FILTER (WHERE feed = 'daily') > 0 AS has_daily,
       count(*) FILTER (WHERE feed = 'hourly') > 0 AS has_hourly,
       count(*) FILTER (WHERE feed = 'archive') > 0 AS has_archive,
       count(*) FILTER (WHERE feed = 'daily') AS rows_daily,
       count(*) FILTER (WHERE feed = 'hourly') AS rows_hourly,
       count(*) FILTER (WHERE feed = 'archive') AS rows_archive
FROM fr GROUP BY city
"""

FEED_COVERAGE_REPORT_SQL = "WITH " + _FEED_ROWS + """
SELECT city, feed, count(*) AS n_rows, count(*) FILTER (WHERE date IS NULL) AS n_bad_dates,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates,
       CAST(COALESCE(max(date) - min(date) + 1 - count(DISTINCT date), 0) AS BIGINT) AS n_missing_days
FROM fr GROUP BY city, feed
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + _FEED_ROWS + """,
l AS (SELECT feed, city, CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS lateness
      FROM fr WHERE date IS NOT NULL)
SELECT feed, city,
       CASE WHEN lateness < 0 THEN 'early' WHEN lateness <= 1 THEN 'on_time' WHEN lateness <= 7 THEN 'week'
            WHEN lateness <= 30 THEN 'month' ELSE 'late' END AS band,
       count(*) AS n_rows, CAST(max(lateness) AS INTEGER) AS max_lateness
FROM l GROUP BY 1, 2, 3
"""

DUPLICATE_ROWS_REPORT_SQL = f"""
WITH t AS (SELECT source_file, count(*) AS n_rows FROM daily_feed GROUP BY 1),
d AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM daily_feed) GROUP BY 1),
cd AS (SELECT source_file, {_file_name('source_file', '_combined.csv')} AS city, {_field('location', 2)} AS station,
              {_day('timestamp_text')} AS date, {_reading('pm25', 0)} AS pm25 FROM daily_feed),
c AS (SELECT source_file, count(*) AS n_conflicts FROM (
        SELECT source_file, city, station, date FROM cd WHERE date IS NOT NULL
        GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT pm25) >= 2) GROUP BY 1)
SELECT t.source_file, t.n_rows, d.n_distinct, t.n_rows - d.n_distinct AS n_repeats,
       COALESCE(c.n_conflicts, 0) AS n_conflicts
FROM t JOIN d USING (source_file) LEFT JOIN c USING (source_file)
"""

NORMALIZE_LOCATION_NAMES_SQL = f"""
WITH l AS (SELECT location FROM daily_feed UNION ALL SELECT location FROM hourly_feed),
c AS (SELECT location, count(*) AS n_rows FROM l WHERE location IS NOT NULL GROUP BY 1),
n AS (SELECT location, {_field('location', 1)} AS city, {_field('location', 2)} AS station, n_rows FROM c)
SELECT n.location, COALESCE(a.city, n.city) AS city, n.station, n.n_rows
FROM n LEFT JOIN (SELECT lower(alias) AS alias, lower(city) AS city FROM city_aliases) a ON n.city = a.alias
"""

DEDUPLICATE_DAILY_ROWS_SQL = f"""
WITH cd AS (
  SELECT {_file_name('source_file', '_combined.csv')} AS city, {_field('location', 2)} AS station,
         {_day('timestamp_text')} AS date, landed_at, {_reading('pm25', 0)} AS pm25,
         timestamp_text, location, pm25 AS r_pm25, pm10, no2, nh3, so2, co, o3
  FROM daily_feed)
SELECT city, station, date, landed_at, pm25, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY city, station, date) AS n_versions,
         row_number() OVER (PARTITION BY city, station, date
                            ORDER BY landed_at DESC, timestamp_text ASC NULLS FIRST, location ASC NULLS FIRST,
                                     r_pm25 ASC NULLS FIRST, pm10 ASC NULLS FIRST, no2 ASC NULLS FIRST,
                                     nh3 ASC NULLS FIRST, so2 ASC NULLS FIRST, co ASC NULLS FIRST,
                                     o3 ASC NULLS FIRST) AS rn
  FROM cd WHERE date IS NOT NULL) WHERE rn = 1
"""

LATEST_READING_PER_STATION_SQL = f"""
WITH cd AS (SELECT {_file_name('source_file', '_combined.csv')} AS city, {_field('location', 2)} AS station,
                   {_day('timestamp_text')} AS date, {_reading('pm25', 0)} AS pm25, landed_at FROM daily_feed)
SELECT city, station, date, pm25, landed_at FROM cd
WHERE station IS NOT NULL AND date IS NOT NULL AND pm25 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, station ORDER BY date DESC, landed_at DESC, pm25 DESC) = 1
"""


def _sub_index(p: str) -> str:
    return (
        f"(SELECT round((b.aqi_max - b.aqi_min) / NULLIF(b.{p}_max - b.{p}_min, 0) * (d.{p} - b.{p}_min) + b.aqi_min, 0) "
        f"FROM cb b WHERE d.{p} BETWEEN b.{p}_min AND b.{p}_max) AS {p}_index"
    )


def _capped_index(p: str) -> str:
    top = f"FROM cb b WHERE b.{p}_min IS NOT NULL AND b.{p}_max IS NOT NULL"
    within = _sub_index(p).removesuffix(f" AS {p}_index")
    return (
        f"COALESCE({within}, CASE WHEN d.{p} > (SELECT max(b.{p}_max) {top}) "
        f"THEN (SELECT arg_max(b.aqi_max, b.{p}_min) {top}) END) AS {p}_index"
    )


ALL_POLLUTANT_SUB_INDICES_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL}), cb AS ({CLEAN_BREAKPOINTS_SQL})
SELECT d.city, d.station, d.date, {", ".join(_sub_index(p) for p in _DAILY)}
FROM cd d WHERE d.date IS NOT NULL
"""


# ---- forecasting features ---------------------------------------------------------

def _features_sql(include_current: bool) -> str:
    def frame(k: int) -> str:
        if include_current:
            return f"ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW"
        return f"ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING"

    rolls = ",\n".join(
        f"CASE WHEN count(target) OVER (PARTITION BY city ORDER BY date {frame(k)}) = {k} "
        f"THEN avg(target) OVER (PARTITION BY city ORDER BY date {frame(k)}) END AS roll{k}"
        for k in (3, 7, 30)
    )
    lags = ", ".join(
        f"CAST(lag(target, {k}) OVER (PARTITION BY city ORDER BY date) AS DOUBLE) AS lag{k}"
        for k in (1, 2, 7, 14)
    )
    return f"""series AS (SELECT city, date, avg(aqi_pm25) AS target FROM silver GROUP BY city, date),
feat_all AS (
  SELECT city, date, CAST(target AS DOUBLE) AS target, {lags},
         {rolls},
         CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
         CAST(year(date) AS INTEGER) AS year, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek
  FROM series),
feat AS (
  SELECT * FROM feat_all
  WHERE target IS NOT NULL AND lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag7 IS NOT NULL
    AND lag14 IS NOT NULL AND roll3 IS NOT NULL AND roll7 IS NOT NULL AND roll30 IS NOT NULL)"""


FEATURE_TABLE_SQL = WITH_SILVER + ",\n" + _features_sql(True) + "\nSELECT * FROM feat"

LEAK_FREE_FEATURE_TABLE_SQL = WITH_SILVER + ",\n" + _features_sql(False) + "\nSELECT * FROM feat"

_SPLIT = """,
split AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY date)
            > count(*) OVER (PARTITION BY city) - ceil(0.2 * count(*) OVER (PARTITION BY city)) AS is_test
  FROM feat)
"""

CHRONOLOGICAL_SPLIT_SQL = (
    WITH_SILVER + ",\n" + _features_sql(False) + _SPLIT + "SELECT city, date, is_test FROM split"
)

ASSEMBLED_FEATURE_VECTORS_SQL = (
    WITH_SILVER + ",\n" + _features_sql(False) + _SPLIT
    + """SELECT city, date, target AS label,
       [lag1, lag2, lag7, lag14, roll3, roll7, roll30,
        CAST(day AS DOUBLE), CAST(month AS DOUBLE), CAST(year AS DOUBLE), CAST(dayofweek AS DOUBLE)] AS features,
       is_test
FROM split"""
)

FORECAST_ERROR_METRICS_SQL = (
    WITH_SILVER + ",\n" + _features_sql(False) + _SPLIT
    + """SELECT city, count(*) AS n, sqrt(avg((target - lag1) * (target - lag1))) AS rmse,
       avg(abs(target - lag1)) AS mae,
       100 * avg(CASE WHEN target <> 0 THEN abs(target - lag1) / abs(target) END) AS mape,
       count(*) FILTER (WHERE target = 0) AS n_skipped
FROM split WHERE is_test GROUP BY city"""
)

_HOUR = (
    "CASE WHEN regexp_full_match(obs_text, "
    "'([0-9]{2}-[0-9]{2}-[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') "
    "THEN CAST(substr(obs_text, 12, 2) AS INTEGER) END"
)

HOURLY_DIURNAL_PROFILE_SQL = f"""
WITH h AS (
  SELECT {_file_name('source_file', '_hourly.csv')} AS city,
         CASE WHEN {_day('obs_text')} IS NOT NULL THEN {_HOUR} END AS hour,
         {_reading('pm25', 0)} AS pm25
  FROM hourly_feed)
SELECT city, hour, count(*) AS n_rows, count(pm25) AS n_values, avg(pm25) AS mean_pm25
FROM h WHERE hour IS NOT NULL GROUP BY city, hour
"""

WRITE_PARTITIONED_INDEX_SQL = WITH_SILVER + (
    "SELECT city, CAST(year(date) AS INTEGER) AS year, loc, station, date, pm25, aqi_pm25, aqi_category FROM silver"
)

MERGE_LATE_DAILY_ROWS_SQL = WITH_SILVER + (
    "SELECT city, loc, station, date, pm25, aqi_pm25, aqi_category FROM silver"
)

_SUB = ", ".join(f"{p}_index" for p in _DAILY)

DOMINANT_POLLUTANT_INDEX_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL}),
cb AS ({CLEAN_BREAKPOINTS_SQL}),
s AS (SELECT d.city, d.station, d.date, {", ".join(_capped_index(p) for p in _DAILY)}
      FROM cd d WHERE d.date IS NOT NULL),
o AS (SELECT *, list_max([{_SUB}]) AS aqi FROM s)
SELECT o.city, o.station, o.date, o.aqi,
       CASE {" ".join(f"WHEN {p}_index = o.aqi THEN '{p}'" for p in _DAILY)} END AS dominant_pollutant,
       (SELECT min(aqi_category) FROM cb WHERE o.aqi BETWEEN cb.aqi_min AND cb.aqi_max) AS aqi_category,
       CAST({" + ".join(f"({p}_index IS NOT NULL)::INTEGER" for p in _DAILY)} AS INTEGER) AS n_indexed
FROM o
"""

STATION_COMPLETENESS_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL}),
d AS (SELECT city, station, date, count(pm25) AS valid FROM cd
      WHERE date IS NOT NULL AND station IS NOT NULL GROUP BY city, station, date)
SELECT city, station, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n_days,
       count(*) FILTER (WHERE valid > 0) AS n_valid_days,
       (count(*) FILTER (WHERE valid > 0)) / day(last_day(min(date))) AS completeness
FROM d GROUP BY city, station, date_trunc('month', date)
"""


# ---- band ranges, sentinels, quality and validation ----------------------------------

_CLOSED = "\\s*([0-9]*\\.?[0-9]+)\\s*-\\s*([0-9]*\\.?[0-9]+)\\s*"
_OPEN = "\\s*([0-9]*\\.?[0-9]+)\\s*\\+\\s*"
_RANGE_P = ("pm25", "pm10", "no2", "o3", "co", "so2", "nh3", "pb")


def _range_bounds(p: str) -> str:
    c = f"{p}_range"
    lo = (
        f"CASE WHEN regexp_full_match({c}, '{_CLOSED}') THEN CAST(regexp_extract({c}, '^{_CLOSED}$', 1) AS DOUBLE) "
        f"WHEN regexp_full_match({c}, '{_OPEN}') THEN CAST(regexp_extract({c}, '^{_OPEN}$', 1) AS DOUBLE) END"
    )
    hi = f"CASE WHEN regexp_full_match({c}, '{_CLOSED}') THEN CAST(regexp_extract({c}, '^{_CLOSED}$', 2) AS DOUBLE) END"
    return f"{lo} AS {p}_min, {hi} AS {p}_max"


PARSE_BAND_RANGES_SQL = (
    "SELECT category AS aqi_category, " + ", ".join(_range_bounds(p) for p in _RANGE_P) + " FROM band_ranges"
)

_SIGNED = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sentinel(p: str) -> str:
    t = _strip(p)
    return (
        f"CASE WHEN {p} IN ('NA', 'None') THEN NULL "
        f"WHEN regexp_full_match({t}, '{_SIGNED}') THEN CAST({t} AS DOUBLE) END"
    )


NULL_SENTINELS_SQL = (
    f"SELECT {_file_name('source_file', '_combined.csv')} AS city, timestamp_text, location, "
    + ", ".join(f"{_sentinel(p)} AS {p}" for p in _DAILY)
    + " FROM daily_feed"
)

_LONG_READINGS = " UNION ALL ".join(
    f"SELECT {_file_name('source_file', '_combined.csv')} AS city, '{p}' AS pollutant, {p} AS value FROM daily_feed"
    for p in _DAILY
)

READING_QUALITY_PROFILE_SQL = f"""
WITH l AS ({_LONG_READINGS}),
k AS (
  SELECT city, pollutant,
         CASE WHEN value IS NULL THEN 'null' WHEN value IN ('NA', 'None') THEN 'marker'
              WHEN {_strip('value')} = '' THEN 'empty' WHEN regexp_full_match(value, '{_NUM}') THEN 'valid'
              ELSE 'invalid' END AS cls
  FROM l)
SELECT city, pollutant, count(*) AS n_rows,
       count(*) FILTER (WHERE cls = 'null') AS n_null, count(*) FILTER (WHERE cls = 'marker') AS n_marker,
       count(*) FILTER (WHERE cls = 'empty') AS n_empty, count(*) FILTER (WHERE cls = 'valid') AS n_valid,
       count(*) FILTER (WHERE cls = 'invalid') AS n_invalid
FROM k GROUP BY city, pollutant
"""


def _missing_sql(p: str) -> str:
    return f"({p} IS NULL OR {p} = '' OR {p} IN ('NA', 'None'))"


_REASONS = ", ".join(
    [
        f"CASE WHEN {_day('timestamp_text')} IS NULL THEN 'bad_date' END",
        f"CASE WHEN location IS NULL OR {_strip('location')} = '' THEN 'missing_location' END",
    ]
    + [
        item
        for p in _DAILY
        for item in (
            f"CASE WHEN {_missing_sql(p)} THEN 'missing_{p}' END",
            f"CASE WHEN NOT {_missing_sql(p)} AND NOT regexp_full_match({p}, '{_NUM}') THEN 'invalid_{p}' END",
        )
    ]
)

VALIDATE_DAILY_READINGS_SQL = f"""
WITH r AS (
  SELECT {_file_name('source_file', '_combined.csv')} AS city, timestamp_text, location, pm25,
         list_sort(list_distinct([{_REASONS}])) AS reasons
  FROM daily_feed)
SELECT city, timestamp_text, location, pm25, reasons,
       NOT (list_has_any(reasons, ['bad_date', 'missing_location', 'missing_pm25', 'invalid_pm25'])) AS is_valid
FROM r
"""

APPEND_EVOLVING_BATCHES_SQL = WITH_API + (
    "SELECT response_id, batch_id, station_id, observed_at, pm25, pm10, no2, so2, co, o3, nh3 FROM parsed"
)

API_CHANGE_FEED_SQL = WITH_API + """,
v AS (SELECT *, row_number() OVER w AS version, """ + ", ".join(f"lag({p}) OVER w AS old_{p}" for p in ("pm25", "pm10", "no2", "so2", "co", "o3", "nh3")) + """
      FROM parsed WINDOW w AS (PARTITION BY station_id, observed_at ORDER BY fetched_at, response_id)),
c AS (SELECT *, list_sort(list_filter([""" + ", ".join(
    f"CASE WHEN {p} IS DISTINCT FROM old_{p} THEN '{p}' END" for p in ("pm25", "pm10", "no2", "so2", "co", "o3", "nh3")
) + """], lambda x: x IS NOT NULL)) AS changed FROM v)
SELECT response_id, batch_id, station_id, observed_at, fetched_at,
       CASE WHEN version = 1 THEN 'insert' ELSE 'update' END AS change, changed, pm25, pm10, no2, so2, co, o3, nh3
FROM c WHERE version = 1 OR len(changed) > 0
"""


def _kept_daily(condition: str) -> str:
    """The newest row of each city, station and date among the rows that meet a condition."""
    return f"""
  SELECT * FROM (
    SELECT {_file_name('source_file', '_combined.csv')} AS city, {_field('location', 2)} AS station,
           {_day('timestamp_text')} AS date, {", ".join(f"{_reading(p, _scale(p))} AS c_{p}" for p in _DAILY)}, f.*
    FROM daily_feed f) WHERE date IS NOT NULL AND {condition}
  QUALIFY row_number() OVER (PARTITION BY city, station, date
                             ORDER BY landed_at DESC, timestamp_text ASC NULLS FIRST, location ASC NULLS FIRST,
                                      {", ".join(f"{p} ASC NULLS FIRST" for p in _DAILY)}) = 1"""


def _exact_average(p: str) -> str:
    return f"CAST(round(CAST(avg(CAST({p} AS DECIMAL(28, 12))) AS DECIMAL(38, 10)), {_scale(p)}) AS DOUBLE)"


MERGE_FEED_AND_API_DAYS_SQL = WITH_API + f""",
cb AS ({CLEAN_BREAKPOINTS_SQL}),
d AS ({_kept_daily('true')}),
a AS (SELECT lower(regexp_replace({_strip('city')}, '\\s+', ' ', 'g')) AS city,
             lower(regexp_replace({_strip('station')}, '\\s+', ' ', 'g')) AS station, CAST(observed_at AS DATE) AS date,
             count(*) AS n, {", ".join(f"{_exact_average(p)} AS {p}" for p in _DAILY)}
      FROM newest GROUP BY 1, 2, 3),
m AS (SELECT COALESCE(d.city, a.city) AS city, COALESCE(d.station, a.station) AS station, COALESCE(d.date, a.date) AS date,
             {", ".join(f"COALESCE(d.c_{p}, a.{p}) AS {p}" for p in _DAILY)},
             CASE WHEN d.c_pm25 IS NOT NULL THEN 'daily' WHEN a.pm25 IS NOT NULL THEN 'api' END AS pm25_source,
             COALESCE(a.n, 0) AS n_observations
      FROM d FULL JOIN a ON d.city IS NOT DISTINCT FROM a.city AND d.station IS NOT DISTINCT FROM a.station AND d.date = a.date)
SELECT m.*, round((b.aqi_max - b.aqi_min) / NULLIF(b.pm25_max - b.pm25_min, 0) * (m.pm25 - b.pm25_min) + b.aqi_min, 0) AS aqi_pm25,
       b.aqi_category
FROM m LEFT JOIN cb b ON m.pm25 BETWEEN b.pm25_min AND b.pm25_max
"""

_RELEASED = "landed_at < CAST(date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMPTZ)"


def _monthly_version(rows: str) -> str:
    return f"""
  SELECT city, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n,
         round(avg(round((b.aqi_max - b.aqi_min) / NULLIF(b.pm25_max - b.pm25_min, 0) * (c_pm25 - b.pm25_min) + b.aqi_min, 0)), 0) AS aqi
  FROM ({rows}) LEFT JOIN cb b ON c_pm25 BETWEEN b.pm25_min AND b.pm25_max GROUP BY 1, 2"""


MONTHLY_INDEX_REVISIONS_SQL = f"""
WITH cb AS ({CLEAN_BREAKPOINTS_SQL}), f AS ({_monthly_version(_kept_daily(_RELEASED))}), l AS ({_monthly_version(_kept_daily('true'))})
SELECT l.city, l.month_start, COALESCE(f.n, 0) AS n_first, l.n AS n_final, f.aqi AS first_aqi, l.aqi AS final_aqi, l.aqi - f.aqi AS revision,
       a.aqi_category AS first_category, b.aqi_category AS final_category, a.aqi_category IS DISTINCT FROM b.aqi_category AS category_changed
FROM l LEFT JOIN f ON l.city IS NOT DISTINCT FROM f.city AND l.month_start = f.month_start
LEFT JOIN cb a ON f.aqi BETWEEN a.aqi_min AND a.aqi_max LEFT JOIN cb b ON l.aqi BETWEEN b.aqi_min AND b.aqi_max
"""

LONG_TERM_CITY_TREND_SQL = WITH_SILVER + """,
m AS (SELECT city, station, month(date) AS month, year(date) AS year, avg(aqi_pm25) AS mean FROM silver
      WHERE station IS NOT NULL AND aqi_pm25 IS NOT NULL GROUP BY ALL),
p AS (SELECT a.city, a.station, (b.mean - a.mean) / (b.year - a.year) AS change
      FROM m a JOIN m b ON a.city IS NOT DISTINCT FROM b.city AND a.station = b.station AND a.month = b.month AND a.year < b.year)
SELECT city, count(DISTINCT station) AS n_stations, count(*) AS n_pairs, count(*) FILTER (WHERE change > 0) AS n_rising,
       count(*) FILTER (WHERE change < 0) AS n_falling, median(change) AS change_per_year
FROM p GROUP BY city
"""

NAIVE_ERROR_BY_HORIZON_SQL = WITH_SILVER + """,
s AS (SELECT city, date, avg(aqi_pm25) AS target FROM silver GROUP BY city, date),
o AS (SELECT *, count(target) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS known FROM s)
SELECT CAST(t.date - o.date AS INTEGER) AS step, count(*) AS n, sqrt(avg((t.target - o.target) ** 2)) AS naive_rmse,
       avg(abs(t.target - o.target)) AS naive_mae
FROM o JOIN s t ON o.city = t.city AND t.date BETWEEN o.date + 1 AND o.date + 30 AND t.target IS NOT NULL
WHERE o.known = 30 AND o.date >= DATE '2022-12-31' AND o.date = last_day(o.date) GROUP BY 1
"""

# ---- bounds for the approximate summaries (not equalities) -------------------------------


def _rank_bounds(values: str, keys: str, quantiles: dict[str, float]) -> str:
    """Per group: exact n and, per quantile, the least and greatest value within the allowed rank band."""
    cols = []
    for name, q in quantiles.items():
        lo = f"r >= {q} * n - 0.01 * n - 1"
        hi = f"r <= {q} * n + 0.01 * n + 1"
        cols.append(f"min(v) FILTER (WHERE {lo} AND {hi}) AS {name}_lo, max(v) FILTER (WHERE {lo} AND {hi}) AS {name}_hi")
    return f"""
WITH x AS ({values}),
y AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY v) AS r, count(*) OVER (PARTITION BY {keys}) AS n FROM x)
SELECT {keys}, min(n) AS n, {", ".join(cols)} FROM y GROUP BY {keys}
"""


APPROX_PM25_PERCENTILE_BOUNDS_SQL = _rank_bounds(
    WITH_SILVER + "SELECT city, CAST(year(date) AS INTEGER) AS year, pm25 AS v FROM silver WHERE pm25 IS NOT NULL",
    "city, year",
    {"p50": 0.5, "p90": 0.9, "p99": 0.99},
)

APPROX_MONTHLY_MEDIAN_BOUNDS_SQL = _rank_bounds(
    WITH_API + (
        "SELECT city, CAST(date_trunc('month', observed_at) AS DATE) AS month_start, pm25 AS v "
        "FROM newest WHERE pm25 IS NOT NULL"
    ),
    "city, month_start",
    {"median": 0.5},
)

EXACT_DISTINCT_STATIONS_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL})
SELECT city, CAST(year(date) AS INTEGER) AS year, count(DISTINCT station) AS stations, count(*) AS n_rows
FROM cd WHERE date IS NOT NULL AND station IS NOT NULL AND pm25 IS NOT NULL GROUP BY city, year(date)
"""

FALLBACK_AGREEMENT_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL}),
d AS (SELECT city, date, avg(pm25) AS daily_pm25 FROM cd WHERE date IS NOT NULL GROUP BY city, date
      HAVING avg(pm25) IS NOT NULL),
fb AS (SELECT city, date, 'hourly' AS feed, pm25_hourly AS v FROM ({HOURLY_DAILY_MEANS_SQL})
       UNION ALL
       SELECT city, date, 'archive', pm25_final FROM ({ARCHIVE_DAILY_MEANS_SQL}))
SELECT d.city, fb.feed, count(*) AS n_days, avg(fb.v - d.daily_pm25) AS mean_diff,
       avg(abs(fb.v - d.daily_pm25)) AS mean_abs_diff, max(abs(fb.v - d.daily_pm25)) AS max_abs_diff
FROM d JOIN fb ON d.city = fb.city AND d.date = fb.date
WHERE fb.v IS NOT NULL
GROUP BY d.city, fb.feed
"""

SPIKE_FLAGS_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL}),
d AS (SELECT city, station, date, avg(pm25) AS day_mean, count(*) AS n_rows FROM cd
      WHERE date IS NOT NULL AND station IS NOT NULL AND pm25 IS NOT NULL GROUP BY city, station, date),
w AS (SELECT *,
             median(day_mean) OVER p AS trailing_median,
             count(*) OVER p AS prior_days
      FROM d
      WINDOW p AS (PARTITION BY city, station ORDER BY date
                   RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT city, station, date, day_mean, trailing_median, day_mean / NULLIF(trailing_median, 0) AS ratio, n_rows
FROM w WHERE prior_days >= 7 AND day_mean > 3 * trailing_median
"""



def _filled(p: str) -> str:
    if p == "nh3":
        return "d.nh3 AS nh3"
    return f"COALESCE(d.{p}, h.{p}_hourly, a.{p}_final) AS {p}"


def _imputed(p: str) -> str:
    m = 10 ** _scale(p)
    run = f"sum(round({p} * {m}, 0)) OVER w / NULLIF(count({p}) OVER w, 0)"
    return f"COALESCE({p}, round({run}, 0) / {m}) AS {p}"


BACKFILLED_OVERALL_INDEX_SQL = f"""
WITH cd AS ({CLEAN_DAILY_READINGS_SQL}),
hm AS ({HOURLY_DAILY_MEANS_SQL}),
am AS ({ARCHIVE_DAILY_MEANS_SQL}),
cb AS ({CLEAN_BREAKPOINTS_SQL}),
bf AS (SELECT d.city, d.station, d.date, {", ".join(_filled(p) for p in _DAILY)}
       FROM cd d
       LEFT JOIN hm h ON d.city = h.city AND d.date = h.date
       LEFT JOIN am a ON d.city = a.city AND d.date = a.date
       WHERE d.date IS NOT NULL),
imp AS (SELECT city, station, date, {", ".join(_imputed(p) for p in _DAILY)}
        FROM bf
        WINDOW w AS (PARTITION BY city, station ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT d.city, d.station, d.date, {", ".join(_capped_index(p) for p in _DAILY)} FROM imp d),
o AS (SELECT *, list_max([{_SUB}]) AS aqi FROM s)
SELECT o.city, o.station, o.date, o.aqi,
       CASE {" ".join(f"WHEN {p}_index = o.aqi THEN '{p}'" for p in _DAILY)} END AS dominant_pollutant,
       (SELECT min(aqi_category) FROM cb WHERE o.aqi BETWEEN cb.aqi_min AND cb.aqi_max) AS aqi_category,
       CAST({" + ".join(f"({p}_index IS NOT NULL)::INTEGER" for p in _DAILY)} AS INTEGER) AS n_indexed
FROM o
"""
