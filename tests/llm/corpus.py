"""Small synthetic corpora and the edge-case rows that every corpus operator must handle."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.plans.inspection import operators

# For property-based tests of executor-side code, which do not need a Spark job.
many_examples = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int64(), "toxic": pa.int64()}
    ),
}

# Column names that operators use internally.
CLASHING_NAMES = """
    row key size first document identity tokens ids score kept measures found place node page n words count
    text_hash host path rule verdict mined file gram total block a.b
""".split()

SYLLABLES = {
    "aa": "th er on an in ing the re ed st".split(),
    "bb": "sch ung ich ei au über ver lich ä zu".split(),
    "cc": "ко на то ли ст ра ви же мы ор".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language, with about 12 words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(5)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "two\tWORDS",
    "12 345 ... ### $$$",
    "ÉCOLE école école x y\u0085z \x00\x1f 😀 中文，没有空格。",
    "<|endoftext|> is only text here",
    "line\nline\n\n \nline\r\nline\r\n",
    "same " * 3000,
    "x" * 30_000,
    generate_text(25_000, seed=1),
]


def make_edge_case_documents() -> list[tuple]:
    """Build ``(doc_id, text, lang, source)`` rows with edge-case and duplicate texts and IDs across the int64 range."""
    languages = list(SYLLABLES)
    sources = ["web", "web", "books", "Zeta", "", None, "é"]
    texts = [
        (generate_text(15 + 7 * seed, seed, languages[seed % 3]), languages[seed % 3])
        for seed in range(45)
    ]
    texts += [
        texts[40],
        texts[40],
        (replace_random_words(texts[41][0], 2, seed=0), None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    ids = [2**63 - 1, -(2**63), 2**53 + 1, 2**53, *range(-20, 1000, 7)]
    return [
        (ids[index], *text, sources[index % len(sources)])
        for index, text in enumerate(texts)
    ]


def make_invalid_id_documents() -> list[tuple]:
    """Build exact duplicate rows and rows with duplicate or null IDs, plus a few valid rows."""
    text_a, text_b, text_c = (generate_text(60, seed) for seed in (101, 102, 103))
    rows = [
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, text_b),
        (None, text_c),
        (None, text_c),
        (None, None),
        (3, ""),
    ]
    return [(*row, "aa", "web") for row in rows] + [
        (9, generate_text(40, 104), None, None)
    ]


def make_arrow_table(rows: list[tuple], dataset: str = "documents") -> pa.Table:
    """Build an Arrow table with the dataset's schema, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[dataset]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, rows: list[tuple], dataset: str = "documents"
) -> DataFrame:
    """Build a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    return spark.createDataFrame(make_arrow_table(rows, dataset)).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def write_corpus(corpus_dir: Path, **datasets: list[tuple]) -> str:
    """Write every dataset to ``corpus_dir`` as Parquet. Omitted datasets are written with no rows."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(datasets.get(name, []), name),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_rows(
    corpus_dir: str, *columns: str, dataset: str = "documents"
) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{dataset}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not [
        name
        for name in operators(df)
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", name)
    ]
