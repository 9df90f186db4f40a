"""Configuration for the standard training corpus, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.llm.sharding import SlotMapStore, assign_shards
from courtbook.sources.workspace import new_work_folder

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
WINDOW_WORDS = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
N_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def assign_new_shards(docs: DataFrame) -> DataFrame:
    """Create a new slot map in the shared work folder and use it to assign shards."""
    store = SlotMapStore(
        docs.sparkSession, new_work_folder(docs.sparkSession, "slot-maps")
    )
    return assign_shards(docs, store.rebalance(docs, N_SHARDS))
