"""Pipeline that turns raw documents into a sharded training corpus.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve their input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from courtbook.llm import recipe
from courtbook.llm.decontamination import remove_overlaps
from courtbook.llm.mixing import plan_mix
from courtbook.llm.recipe import read_table
from courtbook.llm.sharding import write_shards
from courtbook.llm.simhash import remove_near_duplicates
from courtbook.llm.toxicity import remove_toxic, train_toxicity
from courtbook.session import build_session
from courtbook.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `labels`. No-op if there are no labels."""
    return remove_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per exact or near-duplicate group. Texts with no words form one group."""
    return remove_near_duplicates(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap `benchmark`, dropping documents that contain nothing else."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _refresh_n_chars(
        remove_overlaps(docs, benchmark, window_words=recipe.WINDOW_WORDS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Each sampled copy is a separate row with the original doc_id. Texts with no words are dropped.
    """
    mix = plan_mix(docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS)
    return _refresh_n_chars(mix.documents())


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards, adding `size`, `virtual_slot`, `shard` and `position` columns."""
    return recipe.assign_new_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if the column exists, since the text may have been shortened."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder to write the shards to")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
