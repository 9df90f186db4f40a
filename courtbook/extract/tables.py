"""Find HTML tables in a page's `tables` column and extract records from their rows."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    flatten,
    get,
    lit,
    lower,
    struct,
    transform,
)

from courtbook.functions.arrays import find_first, coalesce_array

# Header labels that identify each table, regardless of its position on the page.
HEADER_LABELS = {
    "record": ("Conference Record", "Overall Record"),
    "roster": ("Player", "Pos", "Ht", "Elig", "Hometown"),
    "career": ("Season", "Team", "Num", "Elig"),
}

Fields = dict[str, Column]


def alias_fields(fields: Mapping[str, Column]) -> list[Column]:
    """Alias each column in `fields` with its key."""
    return [value.alias(name) for name, value in fields.items()]


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.and_, conditions)


def header(table: Column) -> Column:
    """Return the lowercased cells of the table's first row, or null if the table is empty."""
    return transform(get(table, 0)["cells"], lambda cell: lower(cell))


def header_contains(table: Column, label: str) -> Column:
    """Check whether any cell in the table's first row contains `label`, ignoring case."""
    return exists(
        get(table, 0)["cells"], lambda cell: lower(cell).contains(label.lower())
    )


def has_labels(table: Column, label_set: str) -> Column:
    return all_of([header_contains(table, label) for label in HEADER_LABELS[label_set]])


def find_table_by_labels(label_set: str) -> Column:
    """Return the first table whose header contains every label in the set, or null.

    Cell text includes nested tables, so an outer layout table can match before the inner table.
    """
    return find_first(col("tables"), lambda table: has_labels(table, label_set))


def numbered_rows(table: Column, **extra_fields: Column) -> Column:
    """Add `row_idx` and `extra_fields` to each row of the table."""
    return transform(
        table,
        lambda row, index: struct(
            *alias_fields(
                {
                    **extra_fields,
                    "row_idx": index,
                    "cells": row["cells"],
                    "links": row["links"],
                }
            )
        ),
    )


def body_rows(
    table: Column, predicate: Callable[[Column], Column], **extra_fields: Column
) -> Column:
    """Return the numbered rows below the header whose cells satisfy `predicate`."""
    return F.filter(
        numbered_rows(table, **extra_fields),
        lambda row: (row["row_idx"] > 0) & predicate(row["cells"]),
    )


def labelled_body_rows(
    tables: Column, labels: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    """Pair tables with `labels` by position and return their matching body rows with a `label`."""
    rows_per_table = transform(
        F.slice(tables, 1, len(labels)),
        lambda table, index: body_rows(
            table, predicate, label=lit(list(labels))[index]
        ),
    )
    return flatten(rows_per_table)


def first_link_in_cell(row: Column, position: int) -> Column:
    """Return the `href` of the first link in the cell at `position`, or null."""
    return find_first(row["links"], lambda link: link["cell"] == position)["href"]


@dataclass(frozen=True)
class Section:
    """A list of records on a page: its numbered `rows` and a `read` function to parse each row."""

    rows: Column
    read: Callable[[Column], Fields]

    def as_array(self) -> Column:
        """Return the section as one array of structs per page, the format used in messages."""
        return transform(
            coalesce_array(self.rows), lambda row: struct(*alias_fields(self.read(row)))
        )

    def as_rows(self, parsed_pages: DataFrame, *context_cols: str) -> DataFrame:
        """Explode the section into rows with `page_id`, `row_idx` and the page's `context_cols`."""
        row = col("_row")
        exploded = parsed_pages.select(
            "page_id", *context_cols, explode(self.rows).alias("_row")
        )
        return exploded.select(
            "page_id", "_row.row_idx", *context_cols, *alias_fields(self.read(row))
        )
