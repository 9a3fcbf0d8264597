"""Small synthetic test datasets sampled from a limited set of edge-case values.

Ties, duplicates, nulls and boundary values are deliberately far more frequent than in real data.
"""

import random
from datetime import date, datetime, timedelta

from daymill.music.catalogue import AUDIO_FEATURES

# Midnight boundaries of reporting periods, plus an hour that falls in Sydney's DST gap.
_BASE_TIMESTAMPS = [
    "2019-10-01",
    "2019-10-06 02:00",
    "2019-10-07",
    "2019-10-10",
    "2019-10-11",
    "2019-10-14",
    "2019-11-01",
]
_BASE_TIMESTAMPS += [
    "2019-11-15",
    "2019-11-16",
    "2019-11-24",
    "2019-11-29",
    "2019-11-30",
    "2019-12-01",
    "1969-12-31 23:45",
]
_OFFSET_SECONDS = [-1800, -1, 0, 0, 0.5, 1, 1800, 1800.5, 3601, 40_000]

# Includes one name in two Unicode normalization forms, and two characters that sort in reverse order in UTF-16.
_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f3b5",
]

_TIME_FIELDS = ["2019-12-01 08:05:30 UTC"] * 8 + [
    "2019-12-02 23:59:59",
    "2019-10-06 02:30:00",
    "",
    "2019-12-01",
]
_TIME_FIELDS += [
    "2019-02-30 00:00:00",
    "2019-12-01 24:00:00",
    "2019-12-01 23:59:60",
    "2019-12-01T08:05:30",
]
_TIME_FIELDS += [
    " 2019-12-01 08:05:30",
    "2019-12-01 8:05:30",
    "2019-12-01 08:05:30 utc",
    "#2019",
]
_ID_FIELDS = ["7", "007", "3170000000000000001", "9223372036854775807", ""] * 5
_ID_FIELDS += ["9223372036854775808", "-1", "+1", " 1", "1 ", "1.0", "1e3", "٣", '"1"']
_PRICE_FIELDS = ["1.50", "-2", "0", ""] * 4 + [
    "1.",
    ".5",
    "1e3",
    "NaN",
    "1.5d",
    "--1",
    "1,5",
]
_TEXT_FIELDS = [
    "view",
    "",
    " ",
    "null",
    '"open',
    '"quoted"',
    "back\\slash",
    "it's",
    "я",
]
_EDGE_CASE_LINES = [
    "",
    "   ",
    "event_time,event_type",
    "event_time,",
    "event_time",
    ",",
    ",,,,,,,,",
    " event_time,x",
]
_EDGE_CASE_LINES += ["\t", " \t ", "\x01", "\x00"]
_EXPORT_FILES = [
    "a.csv",
    "b c+%.csv",
    "late/d.csv.gz",
    "_b.csv",
    "_late/c.csv",
    ".d.csv",
    "12:00 [1].bz2",
    "%5Fb.csv",
]

_ARTISTS = [
    "'A'",
    "'B'",
    "'C'",
    "'a'",
    "'A, Jr.'",
    '"O\'B"',
    "'D [x]'",
    "''",
    "'\uff5e'",
    "'\U0001f3b5'",
    "'E \"x\"'",
]
_EDGE_CASE_ARTIST_LISTS = [
    None,
    "",
    "[]",
    "['A'",
    "['A','B']",
    "['A\\'s']",
    "['A']\n",
    "['two\nlines']",
    "['Solo']",
    "['P', 'Q']",
]
_TITLES = [
    *_TEXTS,
    'say "hi"',
    '"',
    "a,b",
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "cr\r",
    "#1",
    "null",
]
_RELEASE_DATES = ["2020"] * 12 + [
    "2019-05",
    "2018-05-01",
    "2016",
    "2015",
    "0000",
    "19??",
    "unknown",
    "20201",
    "",
    None,
]

_SLICE_FILES = [
    f"{region}/2024-{day}.csv"
    for region in ("MSK", "SPB", "msk", "007", "a b+c%20", "x=y", "Я", "_new")
    for day in ("01-31", "02-15", "02-29", "03-01")
]
_INVALID_SLICE_FILES = [
    "2024-02-15.csv",
    "MSK/2024-02-30.csv",
    "MSK/2024-02-15.CSV",
    "MSK/2024-02-15.csv.tmp",
]
_INVALID_SLICE_FILES += [
    "MSK/old/2024-02-15.csv",
    "MSK/2024-2-15.csv",
    "MSK/x2024-02-15.csv",
]


def _make_market_event(rng: random.Random) -> dict:
    event_time = datetime.fromisoformat(rng.choice(_BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )
    return {
        "event_time": rng.choice([event_time] * 15 + [None]),
        "event_type": rng.choice(
            ["view", "cart", "purchase"] * 4
            + ["remove_from_cart", "VIEW", "purchase ", None]
        ),
        "product_id": rng.choice([None, 1, 1, 1, 2, 3, 10, 11, -4]),
        "category_id": rng.choice(
            [None, 3170000000000000001, 3170000000000000001, 3170000000000000002]
        ),
        "category_code": rng.choice(
            [None, "", "a", "a.b", "z.b", "a..c", "a.b.c", "a.b.c.d", "A.b 2", ".b"]
        ),
        "brand": rng.choice([*_TEXTS, "apple", "apple", "Apple", "null"]),
        "price": rng.choice(
            [None, 0.0, -4.99, -5.0, 4.99, 5.0, 25.0, 25.0, 25.0, 25.0, 1999.99]
        ),
        "user_id": rng.choice([None, 1, 1, 1, 2, 9, 10, rng.randrange(100)]),
        "user_session": rng.choice(
            [None, "", "s", "S", f"s{rng.randrange(60)}", f"s{rng.randrange(60)}"]
        ),
        "arrival_date": event_time.date()
        + timedelta(days=rng.choice([-1, 0, 0, 1, 16])),
    }


def _make_export_line(rng: random.Random) -> str:
    ids, texts = _ID_FIELDS, _TEXT_FIELDS
    columns = [
        _TIME_FIELDS,
        texts,
        ids,
        ids,
        texts,
        texts,
        _PRICE_FIELDS,
        ids,
        texts,
        texts,
    ]
    line = ",".join(map(rng.choice, columns[: rng.choice([9] * 12 + [1, 8, 10])]))
    return rng.choice([line] * 60 + _EDGE_CASE_LINES)


def _make_track(rng: random.Random) -> dict:
    artist_names = ", ".join(rng.choices(_ARTISTS, k=rng.choice([1, 1, 2, 3])))
    return {
        "track_id": rng.randrange(200),
        "name": rng.choice(_TITLES),
        "popularity": rng.choice([None, -1, 0, 50, 50, 50, 51, 100]),
        "artists": rng.choice([f"[{artist_names}]"] * 30 + _EDGE_CASE_ARTIST_LISTS),
        "release_date": rng.choice(_RELEASE_DATES),
        **{
            feature: rng.choice([None, *[0.0, 0.005, 0.125, 0.2, 0.957, 1.0] * 3])
            for feature in AUDIO_FEATURES
        },
        "speechiness": rng.choice([0.0, 0.001, 0.011]),
    }


def _make_city_event(rng: random.Random) -> dict:
    return {
        "event_id": rng.choice(
            ["aa", "AA", f"{rng.randrange(300):x}", f"{rng.randrange(300):x}"]
        ),
        "city": rng.choice(["BIG_CITY"] * 20 + _TEXTS),
        "skew_key": rng.choice(["big_event"] * 20 + _TEXTS),
        "event_date": rng.choice(
            ["2020-11-01", "2020-11-01", "2020-11-02", "2020-11-1", "2020/11/01"]
        ),
    }


def _make_call(rng: random.Random, paths: list[str]) -> dict:
    return {
        "file_path": rng.choice(paths),
        "user_id": rng.choice([None] + [1, 1, 2, 3, 4, -5, 2**40] * 4),
        "call_region": rng.choice(
            [None, "", " ", "MSK", " MSK", "MSK ", "SPB", "a,b", 'say "hi"', "\tMSK"]
        ),
        "call_time": rng.choice(
            [
                None,
                "",
                " ",
                " 5",
                "7 ",
                "-3",
                "+3",
                " 1.5",
                "2147483647",
                "2147483648",
                "n/a",
            ]
        ),
    }


def make_edge_case_datasets(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    paths = _SLICE_FILES + _INVALID_SLICE_FILES
    paths_with_calls = rng.sample(paths, len(paths) * 3 // 4)
    return {
        "market_events": add_duplicates([_make_market_event(rng) for _ in range(900)]),
        "market_export": [
            {
                "line_id": n,
                "file_name": rng.choice(_EXPORT_FILES),
                "line": _make_export_line(rng),
            }
            for n in range(500)
        ],
        "tracks_raw": add_duplicates([_make_track(rng) for _ in range(400)]),
        "city_events": add_duplicates([_make_city_event(rng) for _ in range(400)]),
        "event_lists": [
            {
                "event_id": rng.choice([None, "aa", "Aa", "unknown", f"{n:x}"]),
                "list_name": rng.choice(["tiny", "big"]),
            }
            for n in range(40)
        ]
        + [{"event_id": None, "list_name": "blank"}],
        "skew_tags": [
            {
                "skew_key": rng.choice(["big_event", "unused", *_TEXTS]),
                "tag_name": rng.choice(_TEXTS),
                "weight": rng.choice([None, -1, 2**31 - 1]),
            }
            for _ in range(40)
        ],
        "call_files": [
            {"file_path": path, "landed_at": datetime(2024, 3, 5, 1, 2, 3, 456)}
            for path in rng.sample(paths, len(paths) * 3 // 4)
        ],
        "call_rows": add_duplicates(
            [_make_call(rng, paths_with_calls) for _ in range(400)]
        ),
        "served_calls": [
            {
                "call_date": rng.choice(
                    [
                        date(2024, 1, 31),
                        date(2024, 2, 15),
                        date(2024, 2, 16),
                        date(2024, 3, 1),
                    ]
                ),
                "region_code": rng.choice(
                    ["MSK", "SPB", "KHB", "007", "a b+c%20", "x=y"]
                ),
                "user_id": rng.choice([None, 1, 2, 3, 99]),
                "call_count": rng.choice([0, 1, 2, 3]),
            }
            for _ in range(150)
        ],
        "documents": [
            {"doc_id": n, "text": text}
            for n, text in enumerate([*_TEXTS, "a  b", " a\tb\n", "a ab", "a ab"])
        ],
    }
