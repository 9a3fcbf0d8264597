from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from daymill.calls.landing import LandingFolder, cast_call_columns
from daymill.calls.reports import summarize_landed_files
from daymill.calls.synthetic import REGION_WEIGHTS, generate_calls
from daymill.session import scoped_settings
from tests.support import to_multiset, format_call_file, create_df, write_files

DAY_1 = date(2024, 2, 1)
DAY_2 = date(2024, 2, 2)
DAY_3 = date(2024, 2, 3)
SPECIAL_CHARS_REGION = "a b+c=50%"

FILES = {
    "MSK/2024-02-01.csv": format_call_file("1,MSK, 5", "1,MSK, 5", "2, SPB, n/a"),
    "MSK/2024-02-02.csv": format_call_file(",,", '3,"a,""b""",7 '),
    "SPB/2024-02-01.csv": format_call_file(),
    f"{SPECIAL_CHARS_REGION}/2024-02-02.csv": "",
    "007/2024-02-03.csv": format_call_file("4,MSK, 1"),
    **dict.fromkeys(
        [
            "2024-02-01.csv",
            "MSK/2024-02-30.csv",
            "MSK/2024-02-01.csv.tmp",
            "MSK/old/2024-02-01.csv",
            "KHB/notes.txt",
        ],
        format_call_file("9,MSK, 9"),
    ),
}
STALE_ROWS = [
    (day, region, 99, 1)
    for day in (DAY_1, DAY_2)
    for region in ("MSK", "SPB", "KHB", "KHB", SPECIAL_CHARS_REGION)
]
FRESH_ROWS = [
    (DAY_1, "MSK", 1, 2),
    (DAY_1, "MSK", 2, 1),
    (DAY_2, "MSK", None, 1),
    (DAY_2, "MSK", 3, 1),
    (DAY_3, "007", 4, 1),
]


def expected_after_overwrite(*slices):
    return to_multiset(
        [row for row in STALE_ROWS if row[:2] not in slices]
        + [row for row in FRESH_ROWS if row[:2] in slices]
    )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, write_files(tmp_path / "landing", FILES))


def test_scan_derives_date_and_region_from_file_path(landing):
    assert to_multiset(
        cast_call_columns(landing.scan(regions=["MSK", "absent"]).calls)
    ) == to_multiset(
        [
            *[(DAY_1, "MSK", 1, "MSK", 5)] * 2,
            (DAY_1, "MSK", 2, "SPB", None),
            (DAY_2, "MSK", None, None, None),
            (DAY_2, "MSK", 3, 'a,"b"', 7),
        ]
    )


def test_summary_includes_empty_files_and_excludes_invalid_paths(spark, landing):
    listing_df = create_df(
        spark,
        "call_files",
        [{"file_path": "SPB/2024-02-01.csv", "landed_at": datetime(2024, 2, 2, 3)}],
    )
    summary_df = summarize_landed_files(landing.scan(), listing_df)
    assert to_multiset(
        summary_df.select("region", "landed_at").dropna()
    ) == to_multiset([("SPB", datetime(2024, 2, 2, 3))])
    assert to_multiset(
        summary_df.select("date", "region", "call_count")
    ) == to_multiset(
        [
            (DAY_1, "MSK", 3),
            (DAY_1, "SPB", 0),
            (DAY_2, "MSK", 2),
            (DAY_2, SPECIAL_CHARS_REGION, 0),
            (DAY_3, "007", 1),
        ]
    )


def test_scan_reads_only_files_for_requested_dates(landing):
    assert len(landing.scan([DAY_3]).calls.inputFiles()) == 1


@pytest.mark.parametrize("dates", [[], [date(2030, 1, 1)]])
def test_scan_returns_empty_result_when_no_files_match(landing, dates):
    scan_result = landing.scan(dates)
    assert (scan_result.slices(), scan_result.calls.count()) == ([], 0)


def test_scan_raises_when_landing_folder_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, str(tmp_path / "mistyped")).scan()


def test_scan_reads_multiline_fields(spark, tmp_path):
    root = write_files(
        tmp_path, {"MSK/2024-02-01.csv": format_call_file('1,"two\nlines", 5')}
    )
    assert to_multiset(
        LandingFolder(spark, root, multiline=True).scan().calls
    ) == to_multiset([(DAY_1, "MSK", 1, "two\nlines", " 5")])


def test_only_files_listed_as_multiline_are_unsplittable(spark, tmp_path):
    files = {
        "MSK/2024-02-01.csv": format_call_file('1,"two\nlines", 5'),
        "SPB/2024-02-01.csv": format_call_file(*["2,,"] * 1000),
    }
    landing = LandingFolder(
        spark, write_files(tmp_path, files), multiline=["MSK/2024-02-01.csv"]
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        scan_result = landing.scan()
        assert (
            scan_result.calls.filter("region = 'SPB'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
        assert to_multiset(scan_result.calls.select("call_region")) == {
            ("two\nlines",): 1,
            (None,): 1000,
        }
    assert scan_result.slices() == [(DAY_1, "MSK"), (DAY_1, "SPB")]


def test_generated_calls_match_expected_distribution(spark):
    calls_df = generate_calls(spark, DAY_1, DAY_2, calls_per_day=50_000)
    assert dict(calls_df.groupBy("date").count().collect()) == {
        DAY_1: 50_000,
        DAY_2: 50_000,
    }
    percentages = {
        region: count / 1000
        for region, count in calls_df.groupBy("call_region").count().collect()
    }
    assert percentages == pytest.approx(REGION_WEIGHTS, abs=0.6)
    assert calls_df.agg(F.min("user_id"), F.max("user_id")).first() == (1, 100)
    assert calls_df.agg(F.min("call_time"), F.max("call_time")).first() == (0, 999)
