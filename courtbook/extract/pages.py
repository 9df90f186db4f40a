"""Classify pages by status and parse their HTML into generic nested columns."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from courtbook.extract import markup
from courtbook.schemas.messages import MESSAGE_KINDS, MessageKind
from courtbook.schemas.types import INT, TEXT, prune_schema, struct

cloudpickle.register_pickle_by_value(markup)

GOOD = "good"

_ROW_SCHEMA = struct(
    cells=ArrayType(TEXT), links=ArrayType(struct(cell=INT, href=TEXT))
)
PAGE_PARTS = struct(
    text=TEXT,
    text_lines=TEXT,
    n_pieces=INT,
    bolds=ArrayType(TEXT),
    links=ArrayType(TEXT),
    tables=ArrayType(ArrayType(_ROW_SCHEMA)),
    n_tables=INT,
    cells=ArrayType(TEXT),
    error=TEXT,
)

# Keep batches small: until converted to Arrow, a parsed page uses far more memory than its HTML.
_PAGES_PER_BATCH = 64


def is_fetched() -> Column:
    """Check whether the fetch succeeded; `html` is null on failure and empty if not found."""
    return col("html").isNotNull() & (col("html") != "")


def page_status() -> Column:
    """Classify a page as usable ("good") or unusable ("failed", "not_found" or "unknown_kind")."""
    return (
        when(col("html").isNull(), "failed")
        .when(col("html") == "", "not_found")
        .when(col("kind").isin([kind.name for kind in MESSAGE_KINDS]), GOOD)
        .otherwise("unknown_kind")
    )


def filter_pages_by_kind(pages: DataFrame, kind: MessageKind) -> DataFrame:
    """Return the successfully fetched pages of the given message kind."""
    return pages.where((col("kind") == kind.name) & is_fetched())


def parse_pages(pages: DataFrame, *parts: str) -> DataFrame:
    """Parse `html` and replace it with the requested `PAGE_PARTS` and an `error` column.

    Only the requested parts are serialized back to the JVM. An unparseable page gets null parts
    and the reason in `error`, so that it does not fail the rest of the batch.
    """
    parsed_schema = prune_schema(PAGE_PARTS, [*parts, "error"])
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_html(html: str | None) -> dict:
        try:
            page = markup.Page(html or "")
        except ValueError as error:
            return {"error": str(error)}
        return {part: getattr(page, part) for part in parts}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                records = [parse_html(html) for html in chunk["html"].to_pylist()]
                parsed = pa.RecordBatch.from_pylist(records, arrow_schema)
                metadata = chunk.drop_columns("html")
                yield pa.RecordBatch.from_arrays(
                    metadata.columns + parsed.columns,
                    metadata.column_names + parsed.column_names,
                )

    output_schema = StructType([*pages.drop("html").schema, *parsed_schema])
    return pages.mapInArrow(parse_batches, output_schema)
