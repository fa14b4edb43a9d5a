"""Test language identification on held-out texts."""

import zlib

import pytest

from skyledger.llm import linear_svm
from skyledger.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from skyledger.llm.queries import document_languages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, collect_values

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, "abc", None)]
    return train_language_model(
        table(
            spark,
            DOCUMENT_SCHEMA,
            TRAINING_ROWS + TRAINING_ROWS[:1] * 200 + invalid_rows,
        ),
        sample_size=20,
    )


def test_trains_pairwise_classifiers_only_within_language_families(model):
    assert model.members == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    assert model.family_machines.keys() == {"germanic", "romance"}
    assert model.pair_machines.keys() == {("de", "en"), ("es", "fr")}


def test_classifies_unseen_short_texts_regardless_of_label(spark, model):
    cases = (str.lower, str.upper)
    rows = [
        (None, cases[n % 2](generate_text(1000 + n, 4, lang)), "en", lang)
        for lang in SYLLABLES
        for n in range(25)
    ]
    predictions = collect_rows(
        identify_language(table(spark, DOCUMENT_SCHEMA, rows), model)
    )
    assert sum(row["lang_pred"] == row["source"] for row in predictions) >= 98
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_prediction_uses_full_text(model):
    assert (
        model.predict(f"{generate_text(1, 5000)} {generate_text(2, 200_000, 'fr')}")[0]
        == "fr"
    )


def test_ngram_vector_is_independent_of_chunk_size(monkeypatch):
    text = f"{generate_text(1, 300, 'de')}, 12  {generate_text(2, 300)}"
    expected = [array.tolist() for array in linear_svm.ngram_vector(text)]
    monkeypatch.setattr(linear_svm, "_PIECE_BYTES", 7)
    assert [array.tolist() for array in linear_svm.ngram_vector(text)] == expected


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    input_df = with_conflicting_columns(
        documents(
            spark,
            [None, "", "12 ² _ Ⅷ!", "語", generate_text(1, 9), generate_text(1, 9)],
        )
    )
    predictions = collect_values(
        identify_language(input_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3][1] != "und" and predictions[4][1:] == predictions[5][1:]
    filtered_df = filter_by_language_score(input_df, model)
    assert filtered_df.columns == input_df.columns and collect_values(
        filtered_df, "doc_id"
    ) == [4, 5]
    assert_conflicting_columns_preserved(filtered_df)


def test_model_is_independent_of_partitioning_and_duplicates(spark, model):
    retrained = train_language_model(
        table(spark, DOCUMENT_SCHEMA, TRAINING_ROWS[::-1]).repartition(3),
        sample_size=20,
    )
    assert retrained.predict("thing schung") == model.predict("thing schung")


@pytest.mark.parametrize(
    "families", [{}, {"all": "de en es fr"}], ids=["unrelated", "one family"]
)
def test_supports_custom_language_families(spark, families):
    custom_model = train_language_model(
        table(spark, DOCUMENT_SCHEMA, TRAINING_ROWS), families=families
    )
    assert [
        custom_model.predict(generate_text(999, 9, lang))[0] for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_handles_single_language_and_empty_inputs(spark, model):
    assert train_language_model(
        table(spark, DOCUMENT_SCHEMA, TRAINING_ROWS[:3])
    ).predict("ñ") == ("en", 1.0)
    assert train_language_model(documents(spark, [])).predict("thing") == ("und", 0.0)
    assert identify_language(documents(spark, []), model).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = collect_rows(document_languages(spark, corpus_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in labels
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
