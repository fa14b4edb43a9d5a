"""Tests for the command-line jobs. All addresses are synthetic."""

import pytest

from skyledger.llm.__main__ import main
from tests.llm.corpus import generate_text, table
from tests.support import collect_values

CORPUS_SCHEMA = (
    "doc_id long, text string, lang string, source string, url string, path string"
)
TEXT = f"{generate_text(1, 20)} a@b.example.\nReleased under the MIT License."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs") / "corpus")
    df = table(
        spark,
        CORPUS_SCHEMA,
        [(n, TEXT, "en", f"s{n}", f"http://a.example/{n}", f"{n}.txt") for n in (0, 1)],
    )
    df.selectExpr(
        "*", "doc_id AS item_id", "doc_id AS vec_id", "array(1D, doc_id) AS embedding"
    ).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "line, column, expected",
    [
        (
            "filter-urls --allow example --block a.example/1",
            "rule",
            ["a.example/1", "example"],
        ),
        ("identify-language --labelled {corpus}", "lang_pred", ["en", "en"]),
        ("drop-near-duplicates --max-distance 3", "doc_id", [0]),
        ("remove-repeats --min-length 20", "kept_text", ["", ""]),
        ("decontaminate --benchmark {corpus} --remove spans", "text", ["", ""]),
        (
            "find-personal-data",
            "redacted_text",
            [TEXT.replace("a@b.example", "<EMAIL>")] * 2,
        ),
        ("scan-licenses", "license", ["MIT", "MIT"]),
        ("search --queries {corpus} --k 1", "score", [1.0, 1.0]),
        ("mix --weights s0=0,s1=1", "doc_id", [1, 1]),
        ("shard --dimensions source lang --shards 2", "shard", [0, 1]),
    ],
)
def test_job_writes_expected_output(spark, corpus, tmp_path, line, column, expected):
    main(
        [
            *line.format(corpus=corpus).split(),
            "--input",
            corpus,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        collect_values(spark.read.parquet(str(tmp_path / "result")), column) == expected
    )
