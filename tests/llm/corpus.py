"""Small synthetic corpora and related test helpers."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Null, blank and special-character text, null sources, null and duplicate ids, and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", "a"),
    (903, " \t\r\n\x0b\x0c", None),
    (904, "Straße ÉCOLE \U0001f600 naïve\x00nul\x1cend", None),
    (None, "a row without an id", "b"),
    (905, "one id with two texts", "b"),
    (905, "quite another text here", "b"),
    (906, "the very same row twice", "a"),
    (906, "the very same row twice", "a"),
]

# Names of the operators' internal columns, plus one name that requires quoting.
_CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "group",
    "weight",
    "offset",
    "range",
    "words",
    "lines",
    "key",
    "a.b",
)


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def write_tables(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    extra_columns = [
        lit(f"my {name}").alias(name) for name in (*_CONFLICTING_COLUMNS, *extra_names)
    ]
    return df.select("*", *extra_columns)


def keeps_clashing_columns(row: dict) -> bool:
    return all(row[name] == f"my {name}" for name in _CONFLICTING_COLUMNS)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def split_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        word_pattern,
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
