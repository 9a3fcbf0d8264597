"""DuckDB reference SQL for the columns of :mod:`daymill.llm.queries` that are independent of algorithm and model."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_WORDS = f"list_transform({_WORDS}, lambda word: translate(word, {_TO_LOWER}))"

REPETITION_BASE_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents))
    QUALIFY place >= least(n_words, 3)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL"""

SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER scarcer, 0))
              / (sum(weight) OVER () - coalesce(sum(weight) OVER scarcer, 0)) AS words_per_weight
    FROM sources
    WINDOW scarcer AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), targets AS (
    SELECT source, source_size, least(3 * source_size, weight * max(words_per_weight) OVER ())::DOUBLE AS target
    FROM levels
)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source"""

WRITTEN_URL_RULES = f"""
WITH rules (rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL"""
