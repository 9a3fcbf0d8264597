"""What the queries on skewed keys must return, stated the plainest way in DuckDB SQL. The tests compare the two."""

SKEWED_EVENTS_BUILD = """
WITH numbers AS (SELECT event_id AS source_id, ('0x' || sha256(event_id)[1:13])::BIGINT AS n FROM city_events),
draws AS (SELECT *, n / pow(2, 52) AS r, sha256(n::VARCHAR) AS event_id FROM numbers)
SELECT source_id, event_id,
       CASE WHEN r < 0.9 THEN 'BIG_CITY' ELSE 'SMALL_CITY_' || round((r - 0.9::DOUBLE) * 1000)::INT END AS city,
       CASE WHEN r < 0.9 THEN 'big_event' ELSE event_id END AS skew_key,
       strftime(DATE '2020-11-01' + (n % 15)::INT, '%Y-%m-%d') AS date
FROM draws"""

LIST_MATCH_COUNTS = """
SELECT list_name, count(*) AS listed,
       sum((SELECT count(*) FROM city_events WHERE city_events.event_id = event_lists.event_id))::BIGINT AS matches
FROM event_lists GROUP BY list_name"""

LISTED_EVENTS_LOOKUP = """
SELECT list_name, event_lists.event_id, city_events.event_id IS NOT NULL AS found, city, skew_key, event_date
FROM event_lists LEFT JOIN city_events ON city_events.event_id = event_lists.event_id"""

TAGGED_EVENTS = """
SELECT skew_key, event_id, city, event_date, tag_name, weight FROM city_events JOIN skew_tags USING (skew_key)"""

CITY_EVENT_COUNTS = """
SELECT city, count(*) AS event_count FROM city_events WHERE event_date = '2020-11-01' GROUP BY city
ORDER BY event_count DESC, city NULLS FIRST"""

CITY_DISTINCT_EVENTS = """
SELECT city, count(DISTINCT event_id) AS event_count, count(*) AS row_count FROM city_events GROUP BY city
ORDER BY event_count DESC, city NULLS FIRST"""

SUM_BY_KEY = (
    "SELECT skew_key, sum(weight)::BIGINT AS total FROM skew_tags GROUP BY skew_key"
)

WORD_COUNT = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents) GROUP BY word"""

KEY_SKEW_PROFILE = """
WITH keys(column_name, key_value) AS (
    SELECT 'city', city FROM city_events
    UNION ALL SELECT 'skew_key', skew_key FROM city_events
    UNION ALL SELECT 'user_id', user_id::VARCHAR FROM market_events
    UNION ALL SELECT 'product_id', product_id::VARCHAR FROM market_events
    UNION ALL SELECT 'category_id', category_id::VARCHAR FROM market_events),
counts AS (SELECT column_name, key_value, count(*) AS row_count FROM keys GROUP BY ALL)
SELECT column_name, row_number() OVER (w ORDER BY row_count DESC, key_value NULLS FIRST)::INT AS rank, key_value,
       row_count, row_count / sum(row_count) OVER w AS share, count(*) OVER w AS distinct_values
FROM counts WINDOW w AS (PARTITION BY column_name) QUALIFY rank <= 10"""
