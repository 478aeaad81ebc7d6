"""Prepare a text corpus step by step. Each command reads Parquet tables and writes its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import jobs
from skyledger.llm.decontamination import WINDOW_WORDS
from skyledger.llm.html_extraction import extract_main_text
from skyledger.llm.kneser_ney import ORDER, train_model
from skyledger.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from skyledger.llm.minhash import Similarity
from skyledger.llm.mixing import MAX_REPEATS
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.perplexity_filter import KEPT_QUANTILE, classify_by_perplexity
from skyledger.llm.quality_rules import (
    POLICIES,
    STANDARD,
    Policy,
    ablations,
    build_ledger,
)
from skyledger.llm.sharding import assign_shards, link_equal_texts, write_shards
from skyledger.llm.substring_dedup import MIN_WORDS
from skyledger.session import build_session


def _extract_text(pages: DataFrame) -> DataFrame:
    return extract_main_text(pages).drop("html")


def _train_language_model(docs: DataFrame) -> DataFrame:
    return train_language_model(docs).to_table(docs.sparkSession)


def _identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    return identify_languages(docs, LanguageModel.from_table(model))


def _dedup(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    return drop_near_duplicates(docs, Similarity.at(percent, shingle_words))


def _shard(docs: DataFrame, shards: int, balance: str, links: str | None) -> DataFrame:
    links_df = (
        docs.sparkSession.read.parquet(links) if links else link_equal_texts(docs)
    )
    return assign_shards(docs, links_df, shards, balance)


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of 1 or more")
    return int(text)


def _get_policy(version: str) -> Policy:
    if _count(version) not in POLICIES:
        raise argparse.ArgumentTypeError(
            f"must be one of the versions {list(POLICIES)}"
        )
    return POLICIES[int(version)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, tables: Sequence[str], help_text: str
    ) -> argparse.ArgumentParser:
        """Register a subcommand whose input tables and options are passed to ``job`` as keyword arguments."""
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for path_arg in (*tables, "output"):
            subparser.add_argument(path_arg)
        subparser.set_defaults(job=job, tables=tables, write=_write_table)
        return subparser

    add_command(
        "extract", _extract_text, ["pages"], "replace each page's html by its main text"
    )
    add_command(
        "train-languages",
        _train_language_model,
        ["docs"],
        "learn languages from the columns text and lang",
    )
    add_command(
        "languages",
        _identify_languages,
        ["docs", "model"],
        "add each text's languages by a saved model",
    )

    add_command(
        "ledger",
        build_ledger,
        ["docs"],
        "add each text's measurements and the quality rules that it fails",
    )
    for policy_parser in (
        add_command(
            "ablations",
            ablations,
            ["ledger"],
            "report what each quality rule alone decides",
        ),
        add_command(
            "filter",
            jobs.good_documents,
            ["docs"],
            "drop the documents that a quality policy rejects",
        ),
    ):
        policy_parser.add_argument(
            "--policy", type=_get_policy, default=STANDARD, metavar="VERSION"
        )

    train_parser = add_command(
        "train-perplexity",
        train_model,
        ["trusted"],
        "learn an n-gram model of trusted texts",
    )
    train_parser.add_argument("--order", type=_count, default=ORDER)
    score_parser = add_command(
        "perplexity",
        classify_by_perplexity,
        ["docs", "model"],
        "add perplexities and verdicts",
    )
    score_parser.add_argument(
        "--quantile",
        type=float,
        default=KEPT_QUANTILE,
        help="the share of each language to keep",
    )

    redact_parser = add_command(
        "redact", jobs.redacted, ["docs"], "mask credentials in the texts"
    )
    redact_parser.add_argument(
        "--vocabulary-path",
        help="a tiktoken rank file; by default one in TOKENIZER_DIR",
    )

    dedup_parser = add_command(
        "dedup", _dedup, ["docs"], "keep one document of each group of near duplicates"
    )
    dedup_parser.add_argument(
        "--percent",
        type=_count,
        default=Similarity().percent,
        help="the least Jaccard similarity",
    )
    dedup_parser.add_argument(
        "--shingle-words", type=_count, default=Similarity().shingle_words
    )
    repeats_parser = add_command(
        "cut-repeats",
        jobs.without_repeats,
        ["docs"],
        "remove long passages that occur more than once",
    )
    repeats_parser.add_argument("--min-words", type=_count, default=MIN_WORDS)
    decontam_parser = add_command(
        "decontaminate",
        jobs.uncontaminated,
        ["docs", "benchmark"],
        "drop what quotes a benchmark",
    )
    decontam_parser.add_argument(
        "--window",
        type=_count,
        default=WINDOW_WORDS,
        help="how many words make a quotation",
    )

    mix_parser = add_command(
        "mix",
        jobs.mixed,
        ["docs", "weights"],
        "drop or repeat documents to give each source its weight",
    )
    mix_parser.add_argument(
        "--scale",
        type=float,
        default=1.0,
        help="the words of the mix, as a multiple of the corpus",
    )
    mix_parser.add_argument("--max-repeats", type=_count, default=MAX_REPEATS)

    shard_parser = add_command(
        "shard",
        _shard,
        ["docs"],
        "write even shards that keep linked documents together",
    )
    shard_parser.add_argument("--shards", type=_count, required=True)
    shard_parser.add_argument("--balance", choices=["bytes", "rows"], default="bytes")
    shard_parser.add_argument(
        "--links",
        help="a table of linked ids a and b; by default equal texts are linked",
    )
    shard_parser.set_defaults(write=write_shards)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command."""
    options = vars(_build_parser().parse_args(argv))
    job, tables, write, output_path = map(
        options.pop, ("job", "tables", "write", "output")
    )
    spark = spark or build_session("corpus")
    write(
        job(**options | {name: spark.read.parquet(options[name]) for name in tables}),
        output_path,
    )
