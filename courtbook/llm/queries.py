"""Queries that run the corpus operators on a directory of tables, given `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from courtbook.llm import recipe
from courtbook.llm.decontamination import find_overlaps
from courtbook.llm.exact_dedup import exact_duplicate_groups
from courtbook.llm.language_model import score_texts, train_language_model
from courtbook.llm.licences import scan_licences
from courtbook.llm.line_dedup import remove_boilerplate
from courtbook.llm.mixing import plan_mix
from courtbook.llm.recipe import read_table
from courtbook.llm.rows import text_or_empty
from courtbook.llm.simhash import near_duplicate_groups
from courtbook.llm.toxicity import score_toxicity, train_toxicity


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with the size and target of its source."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a digest of the matched item IDs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_overlaps(docs, benchmark, window_words=recipe.WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matched sentence IDs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines that appear in ten or more sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum `doc_id` among its near duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, position within the shard (`slot`) and text checksum.

    `law` is the balancing strategy: equal bytes per shard. `grown_shard` is null because a row's
    assignment after adding a shard depends on the sizes at that time.
    """
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    return recipe.assign_new_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _in_fold(fold: int, of: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)
