"""What the shop's queries must return, stated the plainest way in DuckDB SQL. The tests compare the two."""

_EVENTS = """
events AS (
    SELECT *, event_time::DATE AS event_date,
           CASE WHEN category_code IS NOT NULL THEN split_part(category_code, '.', 1) END AS cat_1,
           CASE WHEN category_code IS NOT NULL THEN split_part(category_code, '.', 2) END AS cat_2,
           CASE WHEN category_code IS NOT NULL THEN split_part(category_code, '.', 3) END AS cat_3
    FROM market_events)"""

_TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?"

PARSED_EXPORT_LINES = rf"""
split_lines AS (
    SELECT *, string_split(line, ',') AS f FROM market_export
    WHERE trim(line, ' ') <> '' AND NOT starts_with(line, 'event_time,')),
parsed_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '{_TIME_PATTERN}') THEN try_cast(f[1][1:19] AS TIMESTAMP) END
               AS event_time,
           nullif(f[2], '') AS event_type,
           CASE WHEN regexp_full_match(f[3], '\d+') THEN try_cast(f[3] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(f[4], '\d+') THEN try_cast(f[4] AS BIGINT) END AS category_id,
           nullif(f[5], '') AS category_code,
           nullif(f[6], '') AS brand,
           CASE WHEN regexp_full_match(f[7], '-?\d+(\.\d+)?') THEN try_cast(f[7] AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(f[8], '\d+') THEN try_cast(f[8] AS BIGINT) END AS user_id,
           nullif(f[9], '') AS user_session
    FROM split_lines)"""

MARKET_EXPORT_SCHEMA_INFER = rf"""
WITH {PARSED_EXPORT_LINES},
names AS (
    SELECT unnest(range(1, 10))::INT AS "position",
           unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price',
                   'user_id', 'user_session']) AS column_name),
kinds AS (
    SELECT "position",
           CASE WHEN coalesce(f["position"], '') = '' THEN 'null'
                WHEN regexp_full_match(f["position"], '-?\d+')
                     AND try_cast(f["position"] AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(f["position"], '-?\d+(\.\d+)?') THEN 'decimal'
                WHEN regexp_full_match(f["position"], '{_TIME_PATTERN}')
                     AND try_cast(f["position"][1:19] AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
                ELSE 'text' END AS kind
    FROM (SELECT f, unnest(range(1, 10)) AS "position" FROM split_lines)),
counts AS (
    SELECT "position", column_name,
           count(*) FILTER (kind = 'null') AS null_count, count(*) FILTER (kind = 'integer') AS integer_count,
           count(*) FILTER (kind = 'decimal') AS decimal_count, count(*) FILTER (kind = 'timestamp') AS timestamp_count,
           count(*) FILTER (kind = 'text') AS text_count
    FROM names LEFT JOIN kinds USING ("position") GROUP BY ALL)
SELECT *, CASE WHEN text_count > 0 THEN 'string'
               WHEN timestamp_count > 0 THEN if(integer_count + decimal_count = 0, 'timestamp', 'string')
               WHEN decimal_count > 0 THEN 'double'
               WHEN integer_count > 0 THEN 'bigint'
               ELSE 'string' END AS inferred_type
FROM counts"""

MARKET_EXPORT_VALIDATE = f"""
WITH {PARSED_EXPORT_LINES}
SELECT line_id, file_name, line,
       CASE WHEN len(f) <> 9 THEN 'field_count'
            WHEN event_time IS NULL THEN 'event_time'
            WHEN f[3] <> '' AND product_id IS NULL THEN 'product_id'
            WHEN f[4] <> '' AND category_id IS NULL THEN 'category_id'
            WHEN f[7] <> '' AND price IS NULL THEN 'price'
            WHEN f[8] <> '' AND user_id IS NULL THEN 'user_id' END AS reason
FROM parsed_lines WHERE reason IS NOT NULL"""

MARKET_EVENTS_DEDUP = """
SELECT * EXCLUDE (arrival_date), min(arrival_date) AS arrival_date, count(*) AS copies
FROM market_events GROUP BY ALL"""

LATE_EVENTS_AUDIT = f"""
WITH {_EVENTS}
SELECT event_date, count(*) AS event_count, count(*) FILTER (arrival_date > event_date) AS late_count,
       max(arrival_date - event_date)::INT AS max_delay_days, count(DISTINCT user_id) AS customers,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (arrival_date <= event_date) AS late_only_customers
FROM events WHERE event_time IS NOT NULL GROUP BY event_date"""

EVENT_TYPES_DAILY = f"""
WITH {_EVENTS}
SELECT event_date, category_id, event_type, count(*) AS event_count, count(DISTINCT user_id) AS distinct_customer_count
FROM events GROUP BY ALL"""

TOP_CATEGORIES = """
SELECT category_code, count(*) AS view_count FROM market_events GROUP BY ALL
ORDER BY view_count DESC, category_code NULLS FIRST"""

PRICE_HISTOGRAM = """
SELECT round(price::VARCHAR::DECIMAL(38, 18), -1)::DOUBLE AS bin, count(DISTINCT product_id) AS cnt
FROM market_events WHERE event_time::DATE = DATE '2019-10-10' GROUP BY ALL
ORDER BY bin NULLS FIRST"""

BRAND_VS_REST = """
SELECT CASE WHEN brand = 'apple' THEN 'true' ELSE 'false' END AS is_apple, count(*) AS count
FROM market_events WHERE event_time >= '2019-10-01' AND event_time < '2019-11-01' GROUP BY ALL
ORDER BY is_apple DESC"""

HOURLY_SALES = """
SELECT date_trunc('hour', event_time) AS hour_id, count(*) AS hourly_count, sum(price) AS hourly_sum,
       count(*) * 100 AS hourly_count_graph
FROM market_events WHERE event_time >= '2019-10-07' AND event_time < '2019-10-14' GROUP BY ALL
ORDER BY hour_id"""

HOUR_OF_DAY_PROFILE = """
WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_id, count(*) AS events, sum(price) AS prices
    FROM market_events WHERE event_time >= '2019-10-01' AND event_time < '2019-11-01' GROUP BY ALL)
SELECT hour(hour_id)::INT AS hour_daily, avg(events) AS avg_count_daily, avg(prices) AS avg_sum_t_daily,
       avg(events) * 100 AS avg_count_daily_graph
FROM hours GROUP BY ALL
ORDER BY hour_daily"""

HOURLY_PURCHASES_FILLED = """
SELECT hour_id, count(event_type) AS purchases, count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0) AS revenue
FROM range(TIMESTAMP '2019-10-01', TIMESTAMP '2019-12-01', INTERVAL 1 HOUR) AS hours(hour_id)
LEFT JOIN market_events ON date_trunc('hour', event_time) = hour_id AND event_type = 'purchase' GROUP BY ALL
ORDER BY hour_id"""

CATEGORY_LEVELS = f"WITH {_EVENTS} SELECT * EXCLUDE (event_date) FROM events"

CATEGORY_TREE_TOTALS = f"""
WITH {_EVENTS},
nodes AS (
    SELECT depth, if(depth >= 1, cat_1, NULL) AS cat_1, if(depth >= 2, cat_2, NULL) AS cat_2,
           if(depth >= 3, cat_3, NULL) AS cat_3, user_id, price, event_type
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM events))
SELECT depth, cat_1, cat_2, cat_3, count(*) AS event_count, count(DISTINCT user_id) AS customers,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM nodes GROUP BY ALL"""

TOP_BRANDS_PER_CATEGORY = f"""
WITH {_EVENTS},
counts AS (SELECT cat_1, cat_2, brand, count(*) AS views FROM events WHERE brand <> 'null' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY cat_2 ORDER BY views DESC, brand, cat_1)::INT AS rank
FROM counts QUALIFY rank <= 3
ORDER BY cat_2 NULLS FIRST, rank"""

TOP_PRODUCTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0) AS revenue
FROM market_events WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY product_id QUALIFY rank <= 20
ORDER BY rank"""

BRAND_REVENUE_RUNNING = f"""
WITH {_EVENTS},
days AS (
    SELECT brand, event_date, count(*) AS purchases, coalesce(sum(price), 0) AS revenue
    FROM events WHERE event_type = 'purchase' AND event_time IS NOT NULL AND brand <> 'null' GROUP BY ALL)
SELECT *, lag(revenue) OVER w AS previous_revenue, sum(revenue) OVER w AS running_revenue
FROM days WINDOW w AS (PARTITION BY brand ORDER BY event_date)"""

BRAND_CHART_STREAKS = f"""
WITH {_EVENTS},
charted AS (
    SELECT category_id, event_date, brand,
           row_number() OVER (PARTITION BY category_id, event_date ORDER BY count(*) DESC, brand) AS place
    FROM events WHERE event_time IS NOT NULL AND category_id IS NOT NULL AND brand <> 'null'
    GROUP BY category_id, event_date, brand QUALIFY place <= 3),
numbered AS (
    SELECT *, event_date - row_number() OVER (PARTITION BY category_id, brand ORDER BY event_date)::INT AS run
    FROM charted),
runs AS (
    SELECT category_id, brand, run, count(*) AS n, count(*) FILTER (place = 1) AS firsts FROM numbered GROUP BY ALL)
SELECT category_id, brand, sum(n)::BIGINT AS chart_days, sum(firsts)::BIGINT AS days_first, max(n) AS longest_streak
FROM runs GROUP BY ALL"""

PRODUCT_PRICE_HISTORY = """
WITH readings AS (
    SELECT product_id, event_time, max(price) AS price FROM market_events
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS previous_price
    FROM readings QUALIFY price IS DISTINCT FROM previous_price)
SELECT product_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to, price, previous_price
FROM changes"""

PURCHASE_FUNNEL = """
WITH with_view AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
                  OVER (PARTITION BY user_session, product_id, category_id) AS viewed_at
    FROM market_events WHERE event_time IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL),
with_cart AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at)
                  OVER (PARTITION BY user_session, product_id, category_id) AS carted_at
    FROM with_view WHERE viewed_at IS NOT NULL),
journeys AS (
    SELECT user_session, product_id, category_id, carted_at,
           bool_or(event_type = 'purchase' AND event_time >= carted_at) AS bought
    FROM with_cart GROUP BY ALL)
SELECT category_id, count(*) AS viewed, count(carted_at) AS carted, count(*) FILTER (bought) AS purchased,
       purchased / viewed AS conversion
FROM journeys GROUP BY category_id"""

SESSION_SUMMARY = """
SELECT user_session, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM market_events WHERE user_session IS NOT NULL GROUP BY ALL"""

USER_VISITS = """
WITH marked AS (
    SELECT user_id, event_time,
           coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                 + INTERVAL 1800 SECOND, true) AS starts
    FROM market_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_time)::BIGINT AS visit_no FROM marked)
SELECT user_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count
FROM numbered GROUP BY ALL"""

USER_ACTIVITY_STREAKS = f"""
WITH {_EVENTS},
days AS (SELECT DISTINCT user_id, event_date FROM events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (SELECT *, event_date - row_number() OVER (PARTITION BY user_id ORDER BY event_date)::INT AS run FROM days),
runs AS (SELECT user_id, run, min(event_date) AS first_day, count(*) AS n FROM numbered GROUP BY ALL)
SELECT user_id, sum(n)::BIGINT AS active_days, count(*) AS streaks, max(n) AS longest_streak,
       first(first_day ORDER BY n DESC, first_day) AS streak_start
FROM runs GROUP BY user_id"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (SELECT DISTINCT user_session, product_id FROM market_events WHERE event_type IN ('cart', 'purchase'))
SELECT own.product_id,
       row_number() OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id)::INT AS rank,
       other.product_id AS other_product_id, count(*) AS sessions
FROM baskets AS own
JOIN baskets AS other ON own.user_session = other.user_session AND own.product_id <> other.product_id
GROUP BY own.product_id, other.product_id QUALIFY rank <= 3"""

USER_RETENTION_COHORTS = """
WITH weekly AS (
    SELECT user_id, event_type, date_trunc('week', event_time)::DATE AS week,
           min(date_trunc('week', event_time)::DATE) OVER (PARTITION BY user_id) AS cohort_week
    FROM market_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY ALL)
SELECT cohort_week, (week - cohort_week) // 7 AS week_no, cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers, active_users / cohort_users AS retention
FROM weekly JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""

CUSTOMER_VALUE_SCORES = """
WITH buyers AS (
    SELECT user_id, max(max(event_time::DATE)) OVER () - max(event_time::DATE) AS recency_days, count(*) AS purchases,
           coalesce(sum(round(price::VARCHAR::DECIMAL(38, 18), 2)), 0) AS exact_spend, count(*) OVER () AS n
    FROM market_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
)
SELECT user_id, recency_days, purchases, exact_spend::DOUBLE AS spend,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // n AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY exact_spend) - 1) // n AS spend_score
FROM buyers"""
