import gzip
from datetime import date, datetime

import pytest

from daymill.shop import daily
from daymill.shop.events import EVENT_COLUMNS
from daymill.shop.export import (
    LineCounts,
    infer_export_schema,
    ingest_export,
    validate_export,
)
from daymill.sources.tables import partition_columns
from tests.support import to_multiset, create_df, write_files

HEADER = ",".join(EVENT_COLUMNS)
VALID_LINE = "2019-12-01 08:05:30 UTC,view,7,3170000000000000001,a.b,acme,-1.50,42,s1"
VALID_EVENT = (
    datetime(2019, 12, 1, 8, 5, 30),
    "view",
    7,
    3170000000000000001,
    "a.b",
    "acme",
    -1.5,
    42,
    "s1",
)
DAY = date(2019, 12, 1)

# Deliberately malformed lines, mapped to their expected parsed events.
MALFORMED_LINES = {
    '2019-02-30 00:00:00, view,x,9223372036854775808,"a,b",1e3,-1,': (
        None,
        " view",
        None,
        None,
        '"a',
        'b"',
    ),
    "2019-12-01 00:00:00,cart": (datetime(2019, 12, 1), "cart"),
    f"{VALID_LINE},extra,fields": VALID_EVENT,
    "event_time": (None,),
    ",,,,,,,,": (None,),
    "\t": (None,),
}


def stored(fields):
    return *fields, *[None] * (9 - len(fields)), fields[0] and fields[0].date()


@pytest.fixture
def export_folder(tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{VALID_LINE}\r\n".encode())
    )
    return write_files(
        tmp_path,
        {"headless.csv": "\n".join([VALID_LINE, "", "  ", HEADER, *MALFORMED_LINES])},
    )


def test_ingest_is_idempotent_and_writes_one_event_per_data_line(
    spark, export_folder, table
):
    for _ in range(2):
        ingest_export(spark, export_folder, table)
        assert to_multiset(spark.table(table)) == to_multiset(
            list(map(stored, [VALID_EVENT, VALID_EVENT, *MALFORMED_LINES.values()]))
        )
    assert partition_columns(spark, table) == ["event_date"]


def test_rerun_completes_monthly_load_interrupted_between_stages(
    spark, export_folder, database, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    load_args = spark, export_folder, f"{database}.events", f"{database}.daily"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily, "rebuild_daily", raise_interrupt)
        daily.load_month(*load_args)
    daily.load_month(*load_args)
    assert to_multiset(daily.read_daily(spark, f"{database}.daily")) == to_multiset(
        [
            (DAY, 3170000000000000001, "view", 3, 1),
            (DAY, None, "cart", 1, 0),
            (None, None, " view", 1, 0),
            (None, None, None, 3, 0),
        ]
    )


def test_validation_accounts_for_every_line(spark, database):
    lines_df = create_df(
        spark,
        "market_export",
        [
            {"line": line}
            for line in [HEADER, VALID_LINE, VALID_LINE, " ", *MALFORMED_LINES]
        ],
    )
    counts = validate_export(lines_df, f"{database}.events", f"{database}.quarantine")
    assert counts == LineCounts(passed=2, failed=6, skipped=2)
    assert to_multiset(spark.table(f"{database}.events")) == to_multiset(
        [stored(VALID_EVENT)] * 2
    )
    assert to_multiset(spark.table(f"{database}.quarantine").select("reason")) == {
        ("event_time",): 2,
        ("field_count",): 4,
    }


def test_inferred_schema_matches_declared_types_for_valid_export(spark):
    inferred_fields = infer_export_schema(
        create_df(spark, "market_export", [{"line": HEADER}, {"line": VALID_LINE}])
    ).collect()
    expected_types = [
        "timestamp",
        "string",
        "bigint",
        "bigint",
        "string",
        "string",
        "double",
        "bigint",
        "string",
    ]
    assert [row.inferred_type for row in inferred_fields] == expected_types
