"""What the call reports must return, stated the plainest way in DuckDB SQL. The tests compare the two."""

_PARTITION_COLUMNS_SQL = r"""
    CASE WHEN regexp_full_match(file_path, '[^/]+/\d{4}-\d\d-\d\d\.csv') THEN try_cast(file_path[-14:-5] AS DATE) END
        AS date,
    split_part(file_path, '/', 1) AS region"""

EXPECTED_REGIONS = "['MSK', 'SPB', 'KHB', 'POV', 'SIB', 'SOU']"

CALLS = rf"""
files AS (SELECT {_PARTITION_COLUMNS_SQL}, * FROM call_files WHERE date IS NOT NULL),
calls AS (SELECT {_PARTITION_COLUMNS_SQL}, * FROM call_rows WHERE date IS NOT NULL),
typed_calls AS (
    SELECT date, region, user_id, nullif(ltrim(call_region, ' '), '') AS call_region,
           CASE WHEN regexp_full_match(call_time, ' *-?\d+ *') THEN try_cast(call_time AS INT) END AS call_time
    FROM calls),
counts AS (SELECT date, region, user_id, count(*) AS count FROM calls GROUP BY ALL),
served AS (SELECT call_date AS date, region_code AS region, user_id, call_count AS count FROM served_calls)"""

CALL_COUNTS = f"WITH {CALLS} SELECT * FROM counts"

CALL_FIELD_COUNTS = f"""
WITH {CALLS}
SELECT date, region, user_id, count(nullif(call_region, '')) AS call_region_count,
       count(nullif(call_time, '')) AS call_time_count
FROM calls WHERE user_id IS NOT NULL AND region IN {EXPECTED_REGIONS} GROUP BY ALL"""

MISSING_CALL_SLICES = f"""
WITH {CALLS},
missing AS (
    SELECT day::DATE AS date, unnest({EXPECTED_REGIONS}) AS region
    FROM generate_series(DATE '2024-02-01', DATE '2024-03-03', INTERVAL 1 DAY) AS days(day)
    EXCEPT SELECT date, region FROM files)
SELECT date, region, count(served.count) AS served_rows
FROM missing LEFT JOIN served USING (date, region) GROUP BY ALL"""

CALLS_RECONCILE = f"""
WITH {CALLS},
stored AS (SELECT date, region, user_id, count(*) AS n, sum(count)::BIGINT AS total FROM served GROUP BY ALL),
compared AS (
    SELECT coalesce(c.date, s.date) AS date, coalesce(c.region, s.region) AS region,
           coalesce(c.user_id, s.user_id) AS user_id, coalesce(c.count, 0) AS landed_count,
           coalesce(s.n, 0) AS served_rows, coalesce(s.total, 0) AS served_count
    FROM counts AS c
    FULL JOIN stored AS s ON c.date = s.date AND c.region = s.region AND c.user_id IS NOT DISTINCT FROM s.user_id)
SELECT *, CASE WHEN served_rows = 0 THEN 'missing' WHEN landed_count = 0 THEN 'surplus'
               WHEN served_rows > 1 THEN 'repeated' WHEN landed_count <> served_count THEN 'differs' END AS status
FROM compared SEMI JOIN files USING (date, region) WHERE status IS NOT NULL"""

TOP_CALLERS_PER_SLICE = f"""
WITH {CALLS},
shares AS (SELECT *, count / sum(count) OVER (PARTITION BY date, region) AS share FROM counts)
SELECT date, region, user_id, count, rank() OVER (PARTITION BY date, region ORDER BY count DESC)::INT AS rank, share
FROM shares WHERE user_id IS NOT NULL QUALIFY rank <= 3"""

CALL_TIME_SUMMARY = f"""
WITH {CALLS}
SELECT date, region, count(*) AS calls, count(DISTINCT user_id) AS callers, count(call_time) AS timed_calls,
       avg(call_time) AS avg_call_time, max(call_time) AS max_call_time,
       count(*) FILTER (call_region <> region) AS other_region_calls
FROM typed_calls GROUP BY ALL"""
