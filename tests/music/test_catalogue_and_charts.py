import csv
import io

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from daymill.music import charts
from daymill.music.catalogue import (
    AUDIO_FEATURES,
    CATALOGUE_SCHEMA,
    explode_credits,
    prepare_tracks,
    read_catalogue,
)
from daymill.music.features import relative_to_year
from tests.support import to_multiset, few_examples, create_df, write_files


def csv_text(rows, line_end="\n"):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        CATALOGUE_SCHEMA.names,
        lineterminator=line_end,
        quoting=csv.QUOTE_NONNUMERIC,
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_tracks_df(spark, rows, strict=False):
    return prepare_tracks(create_df(spark, "tracks_raw", rows), strict)


def make_track(track_id, popularity, artists="['A']", year="2000", **fields):
    return {
        "track_id": track_id,
        "popularity": popularity,
        "artists": artists,
        "release_date": year,
        **fields,
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@few_examples
@given(st.lists(st.text('",\\\n\r \t#aé\U0001f3b5'), min_size=15))
@example(['"', '""', '\\"', "\\", " x ", "a\r\nb", "\n\n", "x" * 10_000, ""])
def test_titles_round_trip_through_csv(spark, tmp_path, line_end, titles):
    rows = [
        {"track_id": n, "name": title, "valence": 0.5} for n, title in enumerate(titles)
    ]
    loaded_df = read_catalogue(
        spark, write_files(tmp_path, {"tracks.csv": csv_text(rows, line_end)}), line_end
    )
    assert to_multiset(loaded_df.select("track_id", "name", "valence")) == to_multiset(
        [(n, t or None, 0.5) for n, t in enumerate(titles)]
    )


def test_lenient_and_strict_artist_list_parsing(spark):
    cases = {
        "['A', 'B']": (["A", "B"], ["A", "B"]),
        "['A, Jr.', \"O'B [live]\"]": (
            ["A", "Jr.", '"OB live"'],
            ["A, Jr.", "O'B [live]"],
        ),
        "[]": ([""], []),
        "['A', 'cut": (["A", "cut"], None),
        repr(["A"] * 20_000): (["A"] * 20_000, ["A"] * 20_000),
        None: (None, None),
    }
    for strict in (False, True):
        parsed_df = make_tracks_df(
            spark, [{"artists": text} for text in cases], strict
        ).select("artists", "array_artist")
        assert dict(parsed_df.collect()) == {
            text: expected[strict] for text, expected in cases.items()
        }


def test_chart_deduplicates_rows_and_ranks_tracks_without_credits(spark):
    rows = [make_track(1, 90)] * 200 + [
        make_track(1, 90, energy=0.1),
        make_track(2, 80, None),
        make_track(3, 70),
        make_track(4, 60),
    ]
    chart_df = charts.yearly_chart(make_tracks_df(spark, rows), size=4)
    assert to_multiset(chart_df.select("rn", "track_id")) == to_multiset(
        [(1, 1), (2, 1), (4, 3)]
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(0, 30),
            st.none() | st.integers(0, 6),
            st.sampled_from(["2000", "?"]),
        ),
        min_size=60,
    ),
    st.integers(1, 25),
)
def test_prefiltered_chart_matches_full_window_ranking(spark, rows, size):
    tracks_df = make_tracks_df(
        spark,
        [
            make_track(track_id, popularity, year=year)
            for track_id, popularity, year in rows
        ],
    )
    popularity_window = Window.partitionBy("release_year").orderBy(
        F.desc_nulls_last("popularity"), "track_id"
    )
    expected_df = (
        tracks_df.distinct()
        .withColumn("rn", F.row_number().over(popularity_window))
        .filter(F.col("rn") <= size)
    )
    assert to_multiset(
        charts.get_chart_tracks(tracks_df, size).drop("array_artist")
    ) == to_multiset(expected_df.drop("array_artist"))


def test_chart_entries_include_ties_at_cutoff(spark):
    rows = [
        make_track(1, 90, "['A', 'B']"),
        make_track(2, 80, "['C']"),
        make_track(3, 80, "['A']"),
        make_track(4, 70, "['D']"),
    ]
    assert charts.chart_entries_with_ties(
        make_tracks_df(spark, rows), size=3
    ).collect() == [("A", 2), ("B", 1), ("C", 1)]


def test_chart_job_writes_both_tables_idempotently_and_returns_report(
    spark, database, tmp_path
):
    rows = [
        make_track(n, 50, year=year)
        for n, year in enumerate(["2001", "2002", "2002", "2004", "?"])
    ]
    input_dir = write_files(
        tmp_path,
        {"tracks.csv": csv_text([*rows, make_track(9, 1, "['A', 'B']", None)])},
    )
    for _ in range(2):
        report_df = charts.run_chart_job(
            spark, input_dir, f"{database}.tracks", f"{database}.credits"
        )
        assert report_df.collect() == [("A", 6, 4, 2), ("B", 1, 1, 0)]
        assert (
            spark.table(f"{database}.tracks").count(),
            spark.table(f"{database}.credits").count(),
        ) == (6, 7)


def test_normalization_divides_by_reported_mean_in_double_precision(spark):
    feature_values = [0.729, 0.211, 0.957, 0.769, 0.556, 0.728]
    means = [0.55, 0.37, 0.2, 0.91, 0.24, 0.6]
    rows = [make_track(0, -1, **dict(zip(AUDIO_FEATURES, feature_values, strict=True)))]
    rows += [
        make_track(n, n, **dict(zip(AUDIO_FEATURES, means, strict=True)))
        for n in range(500)
    ]
    actual = (
        relative_to_year(explode_credits(make_tracks_df(spark, rows)))
        .filter("popularity = -1")
        .first()
    )
    assert [actual[f"{feature}_mean"] for feature in AUDIO_FEATURES] == means
    assert [actual[f"norm_{feature}_mean"] for feature in AUDIO_FEATURES] == [
        1.33,
        0.57,
        4.78,
        0.85,
        2.32,
        1.21,
    ]
