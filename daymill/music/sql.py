"""What the catalogue's queries must return, stated the plainest way in DuckDB SQL. The tests compare the two."""

from daymill.music.catalogue import AUDIO_FEATURES


def _format_per_feature(template: str) -> str:
    return ", ".join(template.format(feature) for feature in AUDIO_FEATURES)


TRACKS = r"""
tracks AS (
    SELECT *, try_cast(regexp_extract(release_date, '^\d{4}') AS INT) AS release_year,
           string_split(regexp_replace(artists, '[\[\]'']', '', 'g'), ', ') AS array_artist
    FROM tracks_raw)"""

CHART = f"""{TRACKS},
charted AS (
    SELECT *, row_number() OVER (
        PARTITION BY release_year
        ORDER BY popularity DESC NULLS LAST, name NULLS FIRST, track_id, artists NULLS FIRST)::INT AS rn
    FROM (SELECT DISTINCT * FROM tracks) QUALIFY rn <= 100),
chart AS (SELECT release_year, rn, track_id, array_artist, unnest(array_artist) AS name_artist FROM charted),
runs AS (
    SELECT name_artist, min(release_year) AS first_year, max(release_year) AS last_year,
           count(DISTINCT release_year) AS n
    FROM (SELECT *, release_year - dense_rank() OVER (PARTITION BY name_artist ORDER BY release_year) AS run
          FROM chart WHERE release_year IS NOT NULL)
    GROUP BY name_artist, run)"""

_CREDITS = f"""{TRACKS},
credits AS (
    SELECT name, popularity, {_format_per_feature("{0}")}, release_year, artists, unnest(array_artist) AS name_artist
    FROM tracks)"""

# DuckDB averages decimals in doubles, so the exact mean is worked out in integers of 10^-18.
_TOTAL = "sum(({0}::VARCHAR::DECIMAL(20, 18) * 1000000000000000000)::HUGEINT)"
_MEAN = f"sign({_TOTAL}) * ((abs({_TOTAL}) // count({{0}}) + 5000000000000000) // 10000000000000000) / 100 AS {{0}}_mean"
_RATIO = "round(({0} / nullif({0}_mean, 0))::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS norm_{0}_mean"

_NORMALIZED = f"""{_CREDITS},
distinct_credits AS (SELECT DISTINCT * FROM credits),
means AS (SELECT release_year, {_format_per_feature(_MEAN)} FROM distinct_credits GROUP BY release_year),
normalized AS (
    SELECT release_year, * EXCLUDE (release_year), {_format_per_feature(_RATIO)}
    FROM distinct_credits JOIN means USING (release_year))"""

_PARTNERS = f"""{TRACKS},
names AS (
    SELECT * FROM (SELECT track_id, release_year, array_artist, unnest(array_artist) AS a FROM tracks) WHERE a <> ''),
together AS (SELECT * FROM (SELECT *, unnest(array_artist) AS b FROM names) WHERE b NOT IN ('', a)),
partners AS (SELECT DISTINCT a, b FROM together)"""

TRACK_CREDITS = f"WITH {_CREDITS} SELECT * FROM credits"

_ITEM = r"""(''[^''\\]*''|"[^"\\]*")"""

TRACK_CREDITS_STRICT = rf"""
WITH lists AS (
    SELECT track_id, regexp_extract_all(artists, '{_ITEM}') AS items
    FROM tracks_raw WHERE regexp_full_match(artists, '\[({_ITEM}(, {_ITEM})*)?\]'))
SELECT track_id, generate_subscripts(items, 1)::INT AS "position", unnest(items)[2:-2] AS name_artist FROM lists"""

YEARLY_CHART = f"WITH {CHART} SELECT * FROM chart"

ARTIST_CHART_ENTRIES = f"""
WITH {CHART} SELECT name_artist, count(*) AS count FROM chart GROUP BY ALL
ORDER BY count DESC, name_artist"""

ARTIST_CHART_ENTRIES_WITH_TIES = f"""
WITH {_CREDITS},
qualifying AS (
    SELECT name_artist FROM credits WHERE popularity > 0
    QUALIFY rank() OVER (PARTITION BY release_year ORDER BY popularity DESC) <= 100)
SELECT name_artist, count(*) AS count FROM qualifying GROUP BY ALL
ORDER BY count DESC, name_artist"""

ARTIST_CHART_YEARS = f"""
WITH {CHART} SELECT name_artist, count(DISTINCT coalesce(release_year, -1)) AS count FROM chart GROUP BY ALL
ORDER BY count DESC, name_artist"""

ARTIST_LONGEST_STREAK = f"""
WITH {CHART} SELECT name_artist, max(n) AS mx FROM runs GROUP BY ALL
ORDER BY mx DESC, name_artist"""

ARTIST_CHART_RUNS = f"""
WITH {CHART}
SELECT name_artist, (row_number() OVER w)::INT AS run_no, first_year, last_year,
       first_year - lag(last_year) OVER w - 1 AS gap_years, (sum(n) OVER w)::BIGINT AS years_so_far
FROM runs WINDOW w AS (PARTITION BY name_artist ORDER BY first_year)"""

ARTIST_RELEASE_YEARS = f"""
WITH {_CREDITS},
numbered AS (
    SELECT *, release_year - row_number() OVER (PARTITION BY name_artist ORDER BY release_year) AS run
    FROM (SELECT DISTINCT name_artist, release_year FROM credits)),
measured AS (SELECT *, count(release_year) OVER (PARTITION BY name_artist, run) AS n FROM numbered)
SELECT name_artist,
       coalesce(list(release_year ORDER BY release_year) FILTER (release_year IS NOT NULL), []) AS years,
       max(n)::INT AS longest_run
FROM measured GROUP BY name_artist"""

YEAR_FEATURE_MEANS = f"WITH {_NORMALIZED} SELECT * FROM means"

NORMALIZED_FEATURES = f"WITH {_NORMALIZED} SELECT * FROM normalized"

TOP_ARTISTS_PER_FEATURE = f"""
WITH {_NORMALIZED},
standings AS (
    SELECT characteristic, name_artist, sum((ratio * 100)::BIGINT) / (count(*) * 100) AS val
    FROM normalized UNPIVOT (ratio FOR characteristic IN ({_format_per_feature("norm_{0}_mean")})) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY characteristic ORDER BY val DESC, name_artist)::INT AS rank
FROM standings QUALIFY rank <= 3
ORDER BY characteristic, rank"""

ARTIST_COLLABORATIONS = f"""
WITH {_PARTNERS}
SELECT a AS artist_a, b AS artist_b, count(DISTINCT track_id) AS tracks, min(release_year) AS first_year,
       max(release_year) AS last_year
FROM together WHERE a < b GROUP BY ALL"""

ARTIST_COLLABORATION_GROUPS = f"""
WITH RECURSIVE {_PARTNERS},
least_known(name_artist, group_name) USING KEY (name_artist) AS (
    SELECT DISTINCT a, a FROM names
    UNION ALL
    SELECT partners.b, min(changed.group_name)
    FROM least_known AS changed
    JOIN partners ON partners.a = changed.name_artist
    JOIN recurring.least_known AS known ON known.name_artist = partners.b
    WHERE changed.group_name < known.group_name GROUP BY partners.b)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM least_known"""

ARTIST_INFLUENCE_RANK = f"""
WITH RECURSIVE {_PARTNERS},
degrees AS (SELECT a AS name_artist, count(*) AS degree, count(*) OVER () AS n FROM partners GROUP BY a),
scores(step, name_artist, degree, score) AS (
    SELECT 0, name_artist, degree, 1 / n FROM degrees
    UNION ALL
    SELECT step + 1, own.name_artist, own.degree, 0.15 / own.n + 0.85 * sum(scores.score / scores.degree)
    FROM scores JOIN partners ON partners.a = scores.name_artist JOIN degrees AS own ON own.name_artist = partners.b
    WHERE step < 20 GROUP BY step, own.name_artist, own.degree, own.n)
SELECT name_artist, degree AS partners, score FROM scores WHERE step = 20"""

TRACK_FEATURE_CORRELATIONS = """
WITH measured AS (
    SELECT ['popularity', 'danceability', 'energy', 'speechiness', 'acousticness', 'liveness', 'valence'] AS names,
           [popularity, danceability, energy, speechiness, acousticness, liveness, valence] AS measures,
           unnest(['all', regexp_extract(release_date, '^[0-9]{4}')]) AS period
    FROM (SELECT DISTINCT * FROM tracks_raw)
), paired AS (
    SELECT period, names[i] AS measure_a, names[j] AS measure_b, measures[i] + 0 * measures[j] AS a,
           measures[j] + 0 * measures[i] AS b
    FROM measured, range(1, 8) firsts (i), range(1, 8) seconds (j) WHERE i < j AND period <> ''
)
SELECT period, measure_a, measure_b, count(a) AS track_count,
       CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN round(corr(a, b), 6) END AS correlation
FROM paired GROUP BY ALL"""
