import inspect

import pytest

from daymill.cli import build_parser, main
from daymill.llm import commands
from tests.llm.corpus import write_corpus
from tests.support import to_multiset

COMMAND_GROUPS = {"corpus": commands}


def test_every_job_shows_docstring_in_help(capsys):
    for job in commands.JOBS:
        with pytest.raises(SystemExit, match="0"):
            build_parser(COMMAND_GROUPS).parse_args(
                ["corpus", job.__name__.replace("_", "-"), "--help"]
            )
        assert inspect.getdoc(job).split()[0] in capsys.readouterr().out


def test_mix_command_saves_result_to_table(spark, table, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(1, "a b", None, "x"), (2, "c d", None, "y"), (3, "e f", None, "z")],
    )
    main(
        [
            "corpus",
            "mix",
            f"{corpus_dir}/documents.parquet",
            "x=1,y=0.5",
            "--save",
            table,
        ],
        COMMAND_GROUPS,
    )
    assert to_multiset(spark.table(table).select("doc_id")) == {(1,): 2, (2,): 1}
