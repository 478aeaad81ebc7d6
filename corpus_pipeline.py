"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import stages
from skyledger.llm.frames import persist_result, workspace
from skyledger.llm.queries import read_table
from skyledger.llm.sharding import write_shards
from skyledger.session import build_session

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_dedup", stages.keep_one_per_group),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet in shared storage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace() as materialise:
        for _, stage in intermediate_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write the shards. This is the entry point for ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, benchmark.parquet and labels.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(spark or build_session("corpus-pipeline"), args.data_dir), args.output
    )


if __name__ == "__main__":
    main()
