"""Tests for learning abusive terms. All texts, insults and labels are synthetic."""

import pytest

from skyledger.llm import queries, stages
from skyledger.llm.abuse_terms import learn_abusive_words
from skyledger.llm.lexicon import ABUSIVE_WORDS
from skyledger.session import create_small_dataframe
from tests.llm.corpora import documents, generate_varied_words

INSULTS = {
    "de": ["Knörzel", "wurps"],
    "fr": ["zébroux", "plafu"],
    None: ["grumbo", "snarp"],
}
TERMS = {word.lower() for words in INSULTS.values() for word in words}


def examples() -> list[tuple]:
    """Return (words, language, label) tuples for 5 toxic and 30 clean documents per language."""
    specs = [(lang, int(n < 5)) for lang in INSULTS for n in range(35)]
    return [
        (generate_varied_words(n, 60) + INSULTS[lang] * toxic, lang, toxic)
        for n, (lang, toxic) in enumerate(specs)
    ]


def tables(spark, rows):
    docs = [
        (n, words and " ".join(words), lang) for n, (words, lang, _) in enumerate(rows)
    ]
    labels = create_small_dataframe(
        spark, [(n, row[2]) for n, row in enumerate(rows)], "doc_id long, toxic int"
    )
    return documents(spark, docs, "doc_id long, text string, lang string"), labels


def test_query_and_stage_reject_unlabelled_abuse_in_every_language(spark, tmp_path):
    insults = INSULTS | {"en": ["stupid", "idiot"]}
    rows = examples() + [
        (generate_varied_words(500, 60) + words, lang, None)
        for lang, words in insults.items()
    ]
    docs, labels = tables(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.dropna().write.parquet(f"{tmp_path}/labels.parquet")

    clean_ids = [n for n, row in enumerate(rows) if row[2] == 0]
    quality_df = queries.document_quality(spark, str(tmp_path))
    for filtered_df in (
        quality_df.where("kept"),
        stages.keep_good_documents(spark, docs, str(tmp_path)),
    ):
        assert sorted(row.doc_id for row in filtered_df.collect()) == clean_ids


def test_ignores_near_duplicates_and_words_benign_in_other_languages(spark):
    near_duplicates = [
        (
            [*generate_varied_words(600, 200), *generate_varied_words(700 + n, 1)],
            "de",
            1,
        )
        for n in range(10)
    ]
    ambiguous_rows = [
        (words + ["gift"] * (lang == "fr" or toxic), lang, toxic)
        for words, lang, toxic in examples()
    ]
    assert (
        learn_abusive_words(
            *tables(
                spark,
                [
                    *ambiguous_rows,
                    *near_duplicates,
                    (None, "de", 1),
                    (["wurps"], "de", None),
                ],
            )
        )
        == TERMS
    )


def test_learns_terms_without_language_column(spark):
    docs, labels = tables(spark, examples())
    assert learn_abusive_words(docs.drop("lang"), labels) == TERMS


@pytest.mark.parametrize("condition", ["toxic = 0", "toxic = 1", "false"])
def test_learning_requires_both_label_classes(spark, condition):
    docs, labels = tables(spark, examples())
    assert not learn_abusive_words(docs, labels.where(condition))


def test_warns_and_uses_default_lexicon_when_labels_are_missing(spark, tmp_path):
    with pytest.warns(UserWarning, match="only English"):
        assert queries.load_abusive_words(spark, str(tmp_path)) == ABUSIVE_WORDS
