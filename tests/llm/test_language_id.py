import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import documents, validate_and_collect, with_edge_case_rows

# Synthetic sample sentences.
ENGLISH = (
    "the weather was warm and the children walked through the fields with their father"
)
GERMAN = "das Wetter blieb schön und die Kinder gingen mit ihrem Vater über die grünen Wiesen"
RUSSIAN = "погода была тёплой и дети гуляли по полям со своим отцом"
TRAINING_ROWS = [
    (ENGLISH, "en"),
    (GERMAN, "de"),
    (RUSSIAN, "ru"),
    (RUSSIAN, None),
    (None, "fr"),
    ("123", "es"),
]


def trained(spark, rows):
    return train_language_model(documents(spark, rows, "text string, lang string"))


def test_identifies_languages_and_shares_in_mixed_text(spark):
    model = trained(spark, TRAINING_ROWS)
    rows = with_edge_case_rows(
        [
            ENGLISH.upper(),
            [GERMAN] * 9000 + [RUSSIAN] * 4000,
            [ENGLISH] * 30 + ["und"],
            "12 ?! 😀",
            [RUSSIAN, ENGLISH],
        ]
    )
    results = validate_and_collect(
        identify_languages(
            documents(spark, rows).withColumn("score", lit("replaced")), model
        ),
        rows,
    )

    assert model.languages == ["de", "en", "ru"]
    detected_languages = [
        [entry.lang for entry in row.languages] for row in results[:5]
    ]
    assert detected_languages == [["en"], ["de", "ru"], ["en"], [], ["en", "ru"]]
    assert results[1].score == pytest.approx(15 * 9 / (15 * 9 + 11 * 4), abs=0.02)
    for row in results:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.score) == (
            tuple(row.languages[0]) if has_letter else ("und", 0)
        )


def test_detects_any_number_of_trained_languages_per_document(spark):
    # Synthetic languages with a one-word vocabulary each.
    words = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]
    model = trained(spark, [(word, word) for word in words])
    rows = [
        (n_languages, " ".join(words[:n_languages] * 30))
        for n_languages in range(1, len(words) + 1)
    ]
    for row in validate_and_collect(
        identify_languages(documents(spark, rows).coalesce(1), model), rows
    ):
        assert sorted(entry.lang for entry in row.languages) == words[: row.doc_id]
        assert [entry.share for entry in row.languages] == pytest.approx(
            [1 / row.doc_id] * row.doc_id, abs=0.001
        )


def test_breaks_ties_by_language_sort_order(spark):
    model = trained(spark, [(ENGLISH, "en-US"), (ENGLISH, "en-GB")])
    assert (
        identify_languages(documents(spark, [(1, ENGLISH)]), model).first().lang_pred
        == "en-GB"
    )


@pytest.mark.parametrize("rows", [TRAINING_ROWS, []], ids=["trained", "untrained"])
def test_model_round_trips_through_parquet(spark, tmp_path, rows):
    model = trained(spark, rows)
    model.to_table(spark).repartition(3).write.parquet(f"{tmp_path}/model")
    loaded = LanguageModel.from_table(spark.read.parquet(f"{tmp_path}/model"))
    assert loaded.languages == model.languages
    np.testing.assert_array_equal(
        loaded.log_probabilities, model.log_probabilities, strict=True
    )


def test_handles_empty_training_set_and_input(spark):
    model = trained(spark, [])
    assert (
        identify_languages(documents(spark, [(1, ENGLISH)]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []
