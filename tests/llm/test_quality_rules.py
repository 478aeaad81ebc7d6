import re
from collections import Counter

from pyspark.sql.functions import lit

from skyledger.llm.quality_rules import (
    BASIC,
    STRICT,
    ablations,
    apply_policy,
    build_ledger,
)
from tests.llm.corpora import (
    generate_repetitive_words,
    documents,
    generate_varied_words,
    validate_and_collect,
    with_edge_case_rows,
    split_words,
)

CLEAN_WORDS = [
    word
    for pair in zip(generate_varied_words(1, 60), ["the", "of", "and"] * 20)
    for word in pair
]

# Synthetic texts, keyed by the rules they violate.
RULE_VIOLATION_CASES = {
    (): CLEAN_WORDS,
    ("too_few_words",): CLEAN_WORDS[:49],
    ("repeated_phrases",): CLEAN_WORDS + CLEAN_WORDS,
    ("repeated_lines",): [*CLEAN_WORDS, *["\nmenu"] * 8],
    ("many_symbols",): [f"{word}#" for word in CLEAN_WORDS],
    ("odd_word_length",): [word * 5 for word in CLEAN_WORDS],
    ("few_letters",): [f"{word}12345" for word in CLEAN_WORDS],
    ("shouting",): [word.upper() for word in CLEAN_WORDS],
    ("abuse",): [*CLEAN_WORDS, "Stupid", "idiot!"],
    ("too_few_words", "shouting"): ["THE", "END"],
}


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rows = with_edge_case_rows(
        [
            *(generate_repetitive_words(n, n, "abcd") for n in range(40)),
            "a\n \na\n \na\r\n<b>&\na",
            "a a a a",
            generate_varied_words(1, 40_000) * 2,
        ]
    )
    for row in validate_and_collect(
        build_ledger(documents(spark, rows).withColumn("n_words", lit("replaced"))),
        rows,
    ):
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert metrics == brute_force_quality_metrics(row.text)
        assert row.n_words or row.failures == 1


def test_policies_and_ablations_run_on_stored_ledger_without_text(spark, tmp_path):
    docs = documents(
        spark,
        [(n, " ".join(words)) for n, words in enumerate(RULE_VIOLATION_CASES.values())],
    )
    build_ledger(docs).drop("text").write.parquet(str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))

    results = apply_policy(ledger).orderBy("doc_id").collect()
    assert [(tuple(row.rejected_by), row.kept) for row in results] == [
        (rules, not rules) for rules in RULE_VIOLATION_CASES
    ]
    assert apply_policy(ledger, BASIC).where("kept AND policy_version = 1").count() == 7
    assert apply_policy(ledger, STRICT).where("kept").count() == 1

    ablations_by_rule = {
        row.rule: tuple(row)[1:] for row in ablations(ledger).collect()
    }
    assert ablations_by_rule["too_few_words"] == (True, 2, 1, 49)
    assert ablations_by_rule["shouting"] == (True, 2, 1, 120)
    assert ablations_by_rule["few_stop_words"] == (False, 1, 0, 0)


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, small_dir):
    filtered_df = apply_policy(
        build_ledger(spark.read.parquet(f"{small_dir}/documents.parquet"))
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(r"\p{Lu}") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    ledger = build_ledger(documents(spark, []))
    assert apply_policy(ledger).collect() == ablations(ledger).collect() == []
