import duckdb
import pytest

from tests.llm.corpus import SCHEMAS, make_edge_case_documents, write_corpus
from tests.support import assert_same_rows, data_dir

# Synthetic URLs on reserved example domains.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/2#/es/",
    "http://example.com/EN/3",
    "http://a.www.example.com/en/4",
    "http://awww.example.com/en/5",
    "http://example.com:80/en/6",
    "http://example.net/es/7?next=http://example.com/",
    "http://net/fr/",
    "http://É.example.net/fr/a\nb",
    "http://example.org/" + "deep/" * 5000 + "?" + "k=v&" * 5000,
]


@pytest.fixture(scope="session", params=["sf0.01", "odd", "empty"])
def corpus(request, tmp_path_factory):
    """Return a directory containing the sample, synthetic edge-case or empty documents, pages and labels datasets."""
    if request.param.startswith("sf"):
        return data_dir(request.param)
    corpus_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return write_corpus(corpus_dir)
    pages = [
        (page_id, url, "<p>page</p>") for page_id, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    return write_corpus(
        corpus_dir,
        documents=make_edge_case_documents(),
        pages=pages,
        labels=[(3, None, 1), (6, 1, None)],
    )


@pytest.fixture
def assert_agrees_with_sql(corpus):
    """Return a function asserting that rows match a DuckDB query over the corpus, on the query's columns only."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)

    def compare(rows, sql):
        relation = connection.sql(sql)
        assert_same_rows(
            [tuple(row[name] for name in relation.columns) for row in rows],
            relation.fetchall(),
        )

    return compare
