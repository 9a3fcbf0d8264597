"""DuckDB batch queries that define each stream's expected output once all input has been processed."""

from daymill.music.sql import CHART

HOURLY_SALES_BY_TYPE = """
SELECT date_trunc('hour', event_time) AS hour_id, event_type, count(*) AS hourly_count, sum(price) AS hourly_sum
FROM market_events WHERE event_time IS NOT NULL GROUP BY ALL"""

LATEST_PRODUCTS = """
SELECT product_id, category_id, brand, price, min(event_time) OVER w AS first_seen, event_time AS last_seen,
       count(*) OVER w AS event_count
FROM market_events WHERE product_id IS NOT NULL AND event_time IS NOT NULL WINDOW w AS (PARTITION BY product_id)
QUALIFY row_number() OVER (
    w ORDER BY event_time DESC, price DESC NULLS LAST, category_id DESC NULLS LAST, brand DESC NULLS LAST) = 1"""

OPEN_CARTS = """
SELECT user_id, product_id, event_time AS carted_at, max(price) AS price
FROM market_events cart
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL AND NOT EXISTS (
    FROM market_events later WHERE later.event_type IN ('purchase', 'remove_from_cart')
    AND later.user_id = cart.user_id AND later.product_id = cart.product_id AND later.event_time >= cart.event_time)
GROUP BY user_id, product_id, event_time
QUALIFY event_time = max(event_time) OVER (PARTITION BY user_id, product_id)"""

DISTINCT_CITY_EVENTS = (
    "SELECT DISTINCT event_id, city, skew_key, event_date FROM city_events"
)

CHARTED_TRACKS = (
    f"WITH {CHART} SELECT release_year, rn, track_id, name, popularity FROM charted"
)
