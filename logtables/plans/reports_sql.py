"""DuckDB SQL stating what the report jobs in ``reports`` return.

Each constant computes one report directly from the stored tables (registered
as views under their table names), without Spark. Tests run both and compare.
Request times follow the same rule as the jobs: the text must have the shape
day/Mon/year:hour:minutes:seconds +zone and name a real instant.
"""

# The request time of a landed row, as a UTC timestamp, or null.
REQUEST_TIME = (
    "CASE WHEN regexp_full_match(dateTimeString, "
    "'[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{1,2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') "
    "THEN timezone('UTC', try_strptime(dateTimeString, '%d/%b/%Y:%H:%M:%S %z')) END"
)
TIMED = f"(SELECT *, {REQUEST_TIME} AS request_time FROM weblog_landed) AS timed_logs"
TIMED_ONLY = f"(SELECT * FROM {TIMED} WHERE request_time IS NOT NULL) AS t"
PATH = "split_part(endpoint, '?', 1)"

METHOD_STATUS_SUMMARY_SQL = """
SELECT method, responseCode, count(*) AS requests, CAST(sum(contentSize) AS BIGINT) AS bytes
FROM weblog_landed GROUP BY method, responseCode
"""

REQUESTS_PER_HOUR_BY_STATUS_SQL = f"""
SELECT date_trunc('hour', request_time) AS hour, responseCode, count(*) AS requests,
       CAST(sum(contentSize) AS BIGINT) AS bytes
FROM {TIMED_ONLY} GROUP BY 1, 2
"""

TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests
FROM (SELECT {PATH} AS path, count(*) AS requests FROM weblog_landed GROUP BY 1)
QUALIFY rank <= 100
"""

TOP_CLIENTS_BY_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, ipAddress) AS INTEGER) AS rank, ipAddress, bytes, requests
FROM (SELECT ipAddress, CAST(sum(contentSize) AS BIGINT) AS bytes, count(*) AS requests FROM weblog_landed GROUP BY 1)
QUALIFY rank <= 50
"""

ERROR_RATE_BY_PATH_SQL = f"""
SELECT path, requests, client_errors, server_errors, server_errors / requests AS error_rate FROM (
  SELECT {PATH} AS path, count(*) AS requests,
         count(*) FILTER (WHERE responseCode BETWEEN 400 AND 499) AS client_errors,
         count(*) FILTER (WHERE responseCode BETWEEN 500 AND 599) AS server_errors
  FROM weblog_landed GROUP BY 1)
WHERE requests >= 100
"""

STATUS_CLASS_DAILY_MIX_SQL = f"""
SELECT day, status_class, requests, requests / sum(requests) OVER (PARTITION BY day) AS share FROM (
  SELECT CAST(request_time AS DATE) AS day,
         CASE WHEN responseCode BETWEEN 100 AND 599 THEN CAST(responseCode // 100 AS VARCHAR) || 'xx' ELSE 'other' END
           AS status_class,
         count(*) AS requests
  FROM {TIMED_ONLY} GROUP BY 1, 2)
"""

DISTINCT_CLIENTS_PER_DAY_SQL = f"""
SELECT CAST(request_time AS DATE) AS day, count(DISTINCT ipAddress) AS clients,
       count(DISTINCT CASE WHEN userID <> '-' THEN userID END) AS users, count(*) AS requests
FROM {TIMED_ONLY} GROUP BY 1
"""

SIZE_MEDIAN_BY_STATUS_SQL = """
SELECT responseCode, max(n) AS requests,
       max(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN contentSize END) AS p50,
       max(CASE WHEN rn = CAST(ceil(0.95 * n) AS BIGINT) THEN contentSize END) AS p95
FROM (SELECT responseCode, contentSize,
             row_number() OVER (PARTITION BY responseCode ORDER BY contentSize) AS rn,
             count(*) OVER (PARTITION BY responseCode) AS n
      FROM weblog_landed)
GROUP BY responseCode
"""

CLIENT_SESSIONS_SQL = f"""
WITH times AS (SELECT DISTINCT ipAddress, request_time FROM {TIMED_ONLY}),
marked AS (
  SELECT ipAddress, request_time,
         sum(CASE WHEN prev IS NULL OR request_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY ipAddress ORDER BY request_time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, lag(request_time) OVER (PARTITION BY ipAddress ORDER BY request_time) AS prev FROM times))
SELECT ipAddress, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS requests,
       CAST(sum(contentSize) AS BIGINT) AS bytes, count(DISTINCT endpoint) AS paths
FROM {TIMED_ONLY} JOIN marked USING (ipAddress, request_time) GROUP BY ipAddress, session_no
"""

TRAFFIC_ROLLUP_DAY_HOUR_SQL = f"""
SELECT CAST(request_time AS DATE) AS day, CAST(hour(request_time) AS INTEGER) AS hour_of_day,
       count(*) AS requests, CAST(sum(contentSize) AS BIGINT) AS bytes
FROM {TIMED_ONLY} GROUP BY ROLLUP (CAST(request_time AS DATE), CAST(hour(request_time) AS INTEGER))
"""

TRAFFIC_CUBE_SQL = """
SELECT method, responseCode, protocol,
       grouping(method) = 1 AS method_all, grouping(responseCode) = 1 AS status_all,
       grouping(protocol) = 1 AS protocol_all, count(*) AS requests
FROM weblog_landed GROUP BY CUBE (method, responseCode, protocol)
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT userID, count(*) AS requests, count(DISTINCT ipAddress) AS clients,
       min(request_time) AS first_seen, max(request_time) AS last_seen
FROM {TIMED} WHERE userID <> '-' GROUP BY userID
"""

NEW_VS_RETURNING_CLIENTS_SQL = f"""
WITH active AS (SELECT DISTINCT ipAddress, CAST(request_time AS DATE) AS day FROM {TIMED_ONLY}),
firsts AS (SELECT ipAddress, min(day) AS first_day FROM active GROUP BY 1)
SELECT day, count(*) AS active, count(*) FILTER (WHERE day = first_day) AS new_clients,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM active JOIN firsts USING (ipAddress) GROUP BY day
"""

ROLLING_24H_REQUESTS_BY_PATH_SQL = f"""
SELECT path, hour, requests,
       sum(requests) OVER (PARTITION BY path ORDER BY hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
         AS trailing_24h
FROM (SELECT {PATH} AS path, date_trunc('hour', request_time) AS hour, count(*) AS requests FROM {TIMED_ONLY} GROUP BY 1, 2)
"""

DAILY_CLIENT_RANK_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, ipAddress, requests, share FROM (
  SELECT day, ipAddress, requests,
         row_number() OVER (PARTITION BY day ORDER BY requests DESC, ipAddress) AS rank,
         requests / sum(requests) OVER (PARTITION BY day) AS share
  FROM (SELECT CAST(request_time AS DATE) AS day, ipAddress, count(*) AS requests FROM {TIMED_ONLY} GROUP BY 1, 2))
WHERE rank <= 10
"""

DEDUPE_LANDED_ACCESS_ROWS_SQL = """
SELECT ipAddress, clientIdentd, userID, dateTimeString, method, endpoint, protocol, responseCode, contentSize,
       count(*) AS copies
FROM weblog_landed GROUP BY ALL
"""

BYTES_BY_EXTENSION_SQL = f"""
SELECT extension, count(*) AS requests, CAST(sum(contentSize) AS BIGINT) AS bytes FROM (
  SELECT contentSize,
         CASE WHEN strpos(regexp_extract({PATH}, '[^/]*$'), '.') > 0
              THEN lower(regexp_extract(regexp_extract({PATH}, '[^/]*$'), '[^.]*$')) ELSE '' END AS extension
  FROM weblog_landed)
GROUP BY extension
"""

SUBNET_TRAFFIC_SQL = """
SELECT network, count(DISTINCT ipAddress) AS clients, count(*) AS requests, CAST(sum(contentSize) AS BIGINT) AS bytes
FROM (
  SELECT ipAddress, contentSize,
         CASE WHEN regexp_full_match(ipAddress, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
                   AND CAST(split_part(ipAddress, '.', 1) AS INTEGER) <= 255
                   AND CAST(split_part(ipAddress, '.', 2) AS INTEGER) <= 255
                   AND CAST(split_part(ipAddress, '.', 3) AS INTEGER) <= 255
                   AND CAST(split_part(ipAddress, '.', 4) AS INTEGER) <= 255
              THEN split_part(ipAddress, '.', 1) || '.' || split_part(ipAddress, '.', 2) || '.'
                   || split_part(ipAddress, '.', 3) || '.0/24'
              ELSE 'other' END AS network
  FROM weblog_landed)
GROUP BY network
"""

HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
WITH hourly AS (
  SELECT ipAddress, date_trunc('hour', request_time) AS hour, count(*) AS requests FROM {TIMED_ONLY} GROUP BY 1, 2),
stats AS (
  SELECT ipAddress, count(*) AS hours, avg(requests) AS mean, stddev_pop(requests) AS stddev FROM hourly GROUP BY 1)
SELECT ipAddress, hour, requests, mean, stddev, (requests - mean) / stddev AS z
FROM hourly JOIN stats USING (ipAddress)
WHERE hours >= 24 AND requests > mean + 3 * stddev
"""

TYPED_REQUEST_TIME_SQL = f"""
SELECT DISTINCT dateTimeString, {REQUEST_TIME} AS request_time FROM weblog_landed
"""

DEVICE_DAILY_ACTIVE_SQL = """
SELECT event_date, appName, count(DISTINCT deviceId) AS devices, count(*) AS events
FROM device_landed GROUP BY event_date, appName
"""

DEVICE_MODEL_SHARE_SQL = """
WITH per_model AS (SELECT appName, deviceModel, count(DISTINCT deviceId) AS devices FROM device_landed GROUP BY 1, 2),
per_app AS (SELECT appName, count(DISTINCT deviceId) AS app_devices FROM device_landed GROUP BY 1)
SELECT m.appName, m.deviceModel, m.devices, m.devices / a.app_devices AS share
FROM per_model m JOIN per_app a ON m.appName IS NOT DISTINCT FROM a.appName
"""

DEVICE_POSITION_QUALITY_SQL = """
SELECT appName, count(*) AS events,
       count(*) FILTER (WHERE lat = 0.0 AND lng = 0.0) AS no_position,
       count(*) FILTER (WHERE NOT (lat BETWEEN -90 AND 90) OR NOT (lng BETWEEN -180 AND 180)) AS out_of_range,
       count(*) FILTER (WHERE time = 0) AS zero_time
FROM device_landed GROUP BY appName
"""

POSITIONED = "NOT (lat = 0.0 AND lng = 0.0) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"

GEO_GRID_DENSITY_SQL = f"""
SELECT event_date, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lng) AS INTEGER) AS cell_lng,
       count(*) AS events, count(DISTINCT deviceId) AS devices
FROM device_landed WHERE {POSITIONED} GROUP BY 1, 2, 3
"""

DEVICE_TRAVEL_DISTANCE_SQL = f"""
WITH pts AS (SELECT DISTINCT * FROM device_landed WHERE {POSITIONED} AND time <> 0),
steps AS (
  SELECT deviceId, event_date, lat, lng,
         lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM pts WINDOW w AS (PARTITION BY deviceId, event_date ORDER BY time, lat, lng))
SELECT deviceId, event_date, count(*) AS points,
       coalesce(sum(CASE WHEN plat IS NOT NULL THEN
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(plng)) / 2), 2)))) END), 0.0)
         AS distance_km
FROM steps GROUP BY 1, 2
"""

DEVICE_APP_SESSIONS_SQL = """
WITH rows AS (SELECT deviceId, appName, time FROM device_landed WHERE appName IS NOT NULL AND time <> 0),
times AS (SELECT DISTINCT deviceId, appName, time FROM rows),
marked AS (
  SELECT deviceId, appName, time,
         sum(CASE WHEN prev IS NULL OR time - prev > 1800000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY deviceId, appName ORDER BY time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, lag(time) OVER (PARTITION BY deviceId, appName ORDER BY time) AS prev FROM times))
SELECT deviceId, appName, min(time) AS session_start, max(time) AS session_end, count(*) AS events
FROM rows JOIN marked USING (deviceId, appName, time) GROUP BY deviceId, appName, session_no
"""

DEVICE_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT deviceId, event_date FROM device_landed WHERE time <> 0),
firsts AS (SELECT deviceId, min(event_date) AS cohort_day FROM active GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_day, CAST(a.event_date - f.cohort_day AS INTEGER) AS day_offset, count(*) AS devices, s.cohort_size
FROM active a JOIN firsts f USING (deviceId) JOIN sizes s USING (cohort_day)
GROUP BY f.cohort_day, 2, s.cohort_size
"""

TOP_APPS_PER_DAY_SQL = """
SELECT event_date, CAST(rank AS INTEGER) AS rank, appName, events, devices FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, appName) AS rank
  FROM (SELECT event_date, appName, count(*) AS events, count(DISTINCT deviceId) AS devices
        FROM device_landed WHERE appName IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""

APP_PAIR_CO_USAGE_SQL = """
WITH apps AS (SELECT DISTINCT deviceId, appName FROM device_landed WHERE appName IS NOT NULL)
SELECT a.appName AS app_a, b.appName AS app_b, count(*) AS devices
FROM apps a JOIN apps b ON a.deviceId = b.deviceId AND a.appName < b.appName
GROUP BY 1, 2
"""

APPROX_DISTINCT_DEVICES_PER_APP_SQL = """
SELECT appName, count(DISTINCT deviceId) AS devices, count(*) AS events FROM device_landed GROUP BY appName
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS positions,
       max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS missing
FROM (SELECT topic, partition, "offset" FROM weblog_records UNION ALL SELECT topic, partition, "offset" FROM device_records)
GROUP BY topic, partition
"""

DEDUPE_REDELIVERED_RECORDS_SQL = """
SELECT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp, timestampType
FROM weblog_records
QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset") = 1
"""

DUPLICATE_PAYLOAD_REPORT_SQL = """
WITH positions AS (
  SELECT DISTINCT topic, value, partition, "offset", timezone('UTC', timestamp) AS ts
  FROM (SELECT * FROM weblog_records UNION ALL SELECT * FROM device_records) WHERE value IS NOT NULL)
SELECT topic, value, count(*) AS positions, min(ts) AS first_timestamp,
       arg_min(partition, (ts, partition, "offset")) AS first_partition,
       arg_min("offset", (ts, partition, "offset")) AS first_offset
FROM positions GROUP BY topic, value HAVING count(*) >= 2
"""

PARTITION_SKEW_REPORT_SQL = """
SELECT topic, partition, records, records / sum(records) OVER (PARTITION BY topic) AS share,
       records / avg(records) OVER (PARTITION BY topic) AS skew
FROM (SELECT topic, partition, count(*) AS records
      FROM (SELECT topic, partition FROM weblog_records UNION ALL SELECT topic, partition FROM device_records)
      GROUP BY 1, 2)
"""

LATEST_COMMITS = """
SELECT group_id, topic, partition, arg_max(committed_offset, (commit_time, committed_offset)) AS committed,
       timezone('UTC', max(commit_time)) AS committed_at, count(*) AS commits
FROM consumer_offsets GROUP BY 1, 2, 3
"""

LATEST_COMMITTED_POSITIONS_SQL = LATEST_COMMITS

CONSUMER_LAG_SQL = f"""
WITH ends AS (
  SELECT CASE WHEN topic LIKE 'weblog.%' THEN 'weblog-lander' WHEN topic = 'device.events' THEN 'device-lander' END
           AS group_id, topic, partition, max("offset") + 1 AS end_offset
  FROM (SELECT topic, partition, "offset" FROM weblog_records UNION ALL SELECT topic, partition, "offset" FROM device_records)
  GROUP BY 2, 3),
commits AS ({LATEST_COMMITS})
SELECT e.group_id, e.topic, e.partition, e.end_offset, c.committed, e.end_offset - c.committed AS lag
FROM ends e LEFT JOIN commits c ON e.group_id = c.group_id AND e.topic = c.topic AND e.partition = c.partition
WHERE e.group_id IS NOT NULL
"""

HOT_KEY_SHARE_SQL = """
WITH recs AS (SELECT topic, key FROM weblog_records UNION ALL SELECT topic, key FROM device_records),
per_key AS (SELECT topic, key, count(*) AS records FROM recs GROUP BY 1, 2),
ranked AS (
  SELECT topic, key, records, records / sum(records) OVER (PARTITION BY topic) AS share FROM per_key)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS INTEGER) AS rank,
       decode(key) AS key_text, records, share
FROM ranked WHERE key IS NOT NULL
QUALIFY rank <= 10
"""

ENVELOPE_REPEATS_SQL = """
SELECT topic, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) - count(DISTINCT (partition, "offset")) AS repeated_rows,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values
FROM (SELECT * FROM weblog_records UNION ALL SELECT * FROM device_records) GROUP BY topic
"""

CONSUMER_TIME_LAG_SQL = f"""
WITH recs AS (SELECT topic, partition, "offset", timezone('UTC', timestamp) AS ts FROM weblog_records
              UNION ALL SELECT topic, partition, "offset", timezone('UTC', timestamp) FROM device_records),
ends AS (
  SELECT CASE WHEN topic LIKE 'weblog.%' THEN 'weblog-lander' WHEN topic = 'device.events' THEN 'device-lander' END
           AS group_id, topic, partition, max("offset") + 1 AS end_offset, max(ts) AS newest
  FROM recs GROUP BY 2, 3),
commits AS ({LATEST_COMMITS}),
resumes AS (SELECT topic, partition, "offset" AS committed, min(ts) AS resume_at FROM recs GROUP BY 1, 2, 3)
SELECT e.group_id, e.topic, e.partition, c.committed, e.end_offset, e.newest, a.resume_at,
       CASE WHEN c.committed IS NULL THEN NULL
            WHEN c.committed >= e.end_offset THEN 0.0
            ELSE (epoch_us(e.newest) - epoch_us(a.resume_at)) / 1000000.0 END AS behind_seconds
FROM ends e
LEFT JOIN commits c ON e.group_id = c.group_id AND e.topic = c.topic AND e.partition = c.partition
LEFT JOIN resumes a ON a.topic = e.topic AND a.partition = e.partition AND a.committed = c.committed
WHERE e.group_id IS NOT NULL
"""
