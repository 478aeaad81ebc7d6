"""End-to-end CLI tests, from arguments to output table. All texts and credentials are synthetic."""

from collections import Counter
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from skyledger.llm.cli import main
from tests.llm.corpora import EXTRA_COLUMNS, documents, generate_varied_words

FIRST, SECOND, THIRD = (" ".join(generate_varied_words(seed, 60)) for seed in range(3))


class CliRunner:
    """Writes input tables and runs CLI commands. Each write goes to a new directory and returns its path."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._paths = (f"{base_dir}/{index}" for index in count())

    def table(self, rows, schema="doc_id long, text string") -> str:
        documents(self._spark, rows, schema).write.parquet(path := next(self._paths))
        return path

    def run(self, *arguments: str) -> str:
        main([*arguments, path := next(self._paths)], self._spark)
        return path

    def read(self, path: str, key: str, value: str) -> dict:
        return dict(self._spark.read.parquet(path).selectExpr(key, value).collect())


@pytest.fixture
def shell(spark, tmp_path):
    return CliRunner(spark, tmp_path)


def test_extracts_text_and_identifies_language_with_saved_model(shell):
    training_path = shell.table(
        [("the warm weather", "en"), ("тёплая погода", "ru")],
        "text string, lang string",
    )
    pages_path = shell.table(
        [(1, "<nav>the weather</nav><p>погода"), (2, None)], "page_id long, html string"
    )
    predictions_path = shell.run(
        "languages",
        shell.run("extract", pages_path),
        shell.run("train-languages", training_path),
    )
    assert shell.read(predictions_path, "text", "lang_pred") == {
        "погода": "ru",
        "": "und",
    }


def test_filters_by_policy_and_reports_ablations(shell):
    docs_path = shell.table([(1, FIRST), (2, SECOND.upper()), (3, None)])
    assert shell.read(shell.run("filter", docs_path), "doc_id", "text") == {1: FIRST}
    assert shell.read(
        shell.run("filter", "--policy=1", docs_path), "doc_id", "text"
    ).keys() == {1, 2}
    decided_by_rule = shell.read(
        shell.run("ablations", shell.run("ledger", docs_path)),
        "rule",
        "decided_documents",
    )
    # The first text has no stop words, so it would be rejected if the policy enabled that rule.
    assert +Counter(decided_by_rule) == {
        "shouting": 1,
        "too_few_words": 1,
        "few_stop_words": 1,
    }


def test_saved_perplexity_model_rejects_junk_text(shell):
    model_path = shell.run(
        "train-perplexity", "--order=2", shell.table([(1, FIRST), (2, SECOND)])
    )
    docs_path = shell.table(
        [(1, THIRD, "xx"), (2, "#1 $2 %3 &4", "xx")],
        "doc_id long, text string, lang string",
    )
    assert shell.read(
        shell.run("perplexity", "--quantile=0.5", docs_path, model_path),
        "doc_id",
        "kept",
    ) == {1: True, 2: False}


def test_text_rewrites_preserve_columns_and_update_n_chars(spark, shell):
    texts = {1: f"{FIRST} token=madeup12", 2: f"{FIRST} end", 3: None}
    rows = [
        (doc_id, text, text and len(text), "mine", "mine")
        for doc_id, text in texts.items()
    ]
    docs_path = shell.table(
        rows, "doc_id long, text string, n_chars long, secrets string, kept_text string"
    )
    result_df = spark.read.parquet(
        shell.run("cut-repeats", shell.run("redact", docs_path))
    )

    assert result_df.schema == spark.read.parquet(docs_path).schema
    expected = [(1, "token=********", 14), (2, "end", 3), (3, None, None)]
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, "mine", "mine", *EXTRA_COLUMNS) for row in expected
    ]


def test_dedup_and_decontaminate_respect_custom_thresholds(shell):
    docs_path = shell.table(
        [
            (1, FIRST),
            (2, f"{FIRST} {' '.join(generate_varied_words(9, 40))}"),
            (3, SECOND),
            (4, THIRD),
        ]
    )
    benchmark_path = shell.table(
        [(1, " ".join([*SECOND.split()[:4], *generate_varied_words(8, 20)]))],
        "item_id long, text string",
    )
    clean_path = shell.run(
        "decontaminate",
        "--window=4",
        shell.run("dedup", "--percent=50", docs_path),
        benchmark_path,
    )
    assert shell.read(clean_path, "doc_id", "text") == {1: FIRST, 4: THIRD}


def test_writes_weighted_mix_as_shards(spark, shell):
    docs_path = shell.table(
        [(1, FIRST, "web"), (2, SECOND, "books")],
        "doc_id long, text string, source string",
    )
    weights_path = shell.table([("web", 1), ("books", 3)], "source string, parts int")
    spark.read.parquet(weights_path).selectExpr(
        "source", "parts AS weight"
    ).write.parquet(f"{weights_path}-named")
    mix_path = shell.run("mix", "--scale=2", docs_path, f"{weights_path}-named")
    rows = spark.read.parquet(
        shell.run("shard", "--shards=2", "--balance=rows", mix_path)
    ).collect()
    assert Counter(row.source for row in rows) == {"web": 1, "books": 3}
    assert sorted((row.shard, row.slot) for row in rows) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_does_not_overwrite_existing_table(spark, shell):
    docs_path = shell.table([(1, "short")])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["filter", docs_path, docs_path], spark)
    assert shell.read(docs_path, "doc_id", "text") == {1: "short"}


@pytest.mark.parametrize(
    "arguments", ["", "filter --policy=9 in out", "cut-repeats --min-words=0 in out"]
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
