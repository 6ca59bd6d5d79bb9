"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes the previous stage's output and the directory of input tables. Intermediate results
are materialized as Parquet to avoid recomputation. All stages preserve their input columns; see the
operators' docstrings for how nulls and duplicate rows are handled.

When run as a script, it takes the input directory and a new output directory for the shards.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from chainloom.llm.decontamination import drop_contaminated
from chainloom.llm.frames import store
from chainloom.llm.host_rules import drop_rejected
from chainloom.llm.mixing import mix_documents
from chainloom.llm.near_duplicates import drop_near_duplicates
from chainloom.llm.queries import N_SHARDS, read_table, default_mix_config
from chainloom.llm.sharding import place_rows
from chainloom.session import build_session
from chainloom.sources.scratch import release, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty text) or have a bad source."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that every source, including null, meets its target.

    Only documents with at least one word are sampled, each at most twice.
    """
    return mix_documents(docs, default_mix_config())


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. The pair is unique per row, even for duplicates."""
    return place_rows(docs, N_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run all stages, and write one folder per shard with its documents in the order of slots."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    with scratch_scope():
        docs = run(spark, args.source).repartitionByRange("shard", "slot")
        docs.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            args.output
        )


if __name__ == "__main__":
    main()
