"""Generic views for exploring page content before writing extraction rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from courtbook.extract.pages import is_fetched, parse_pages
from courtbook.extract.tables import HEADER_LABELS, has_labels, alias_fields
from courtbook.functions.cells import as_height, as_integer, parse_int_pair, as_real
from courtbook.functions.urls import url_param

# Maps each natural key column to the query parameter that holds it in the site's links.
KEY_PARAMETERS = {
    "person_key": "Person",
    "team_key": "Team",
    "gender": "Gender",
    "season": "Season",
    "game_id": "Gameid",
}


def _parse_fetched_pages(pages: DataFrame, *parts: str) -> DataFrame:
    return parse_pages(
        pages.filter(is_fetched()).select("page_id", "html"), *parts
    ).drop("error")


def extract_visible_text(pages: DataFrame) -> DataFrame:
    """Return each fetched page's text fragments, both space-joined and newline-joined."""
    return _parse_fetched_pages(pages, "text", "text_lines", "n_pieces")


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Return the cells of every table row; nested rows also appear under each enclosing table."""
    tables = _parse_fetched_pages(pages, "tables").select(
        "page_id", posexplode("tables").alias("table_idx", "rows")
    )
    return tables.select(
        "page_id", "table_idx", posexplode("rows.cells").alias("row_idx", "cells")
    )


def find_labelled_tables(pages: DataFrame) -> DataFrame:
    """For each known set of header labels, find the first matching table on each page."""

    def find_first_match(label_set: str) -> Column:
        matches = transform("tables", lambda table: has_labels(table, label_set))
        index = array_position(matches, True).cast("int") - 1
        return struct(lit(label_set).alias("label_set"), index.alias("table_idx"))

    table = get("tables", "table_idx")
    return (
        _parse_fetched_pages(pages, "tables")
        .select("*", inline(array(*map(find_first_match, HEADER_LABELS))))
        .filter(col("table_idx") >= 0)
        .withColumns({"n_rows": size(table), "header": table[0]["cells"]})
        .drop("tables")
    )


def extract_link_parameters(pages: DataFrame) -> DataFrame:
    """Return every link with the natural keys parsed from its query string."""
    links = _parse_fetched_pages(pages, "links").select(
        "page_id", posexplode("links").alias("link_idx", "href")
    )
    return links.withColumns(
        {
            column: url_param(col("href"), name)
            for column, name in KEY_PARAMETERS.items()
        }
    )


def profile_cell_values(pages: DataFrame) -> DataFrame:
    """Return each distinct cell text with its frequency and the output of every cell parser."""
    text = col("cell_text")
    parsed_values = {
        "as_int": as_integer(text),
        "as_double": as_real(text),
        **dict(zip(("pair_first", "pair_second"), parse_int_pair(text))),
        "height_inches": as_height(text),
    }
    cells = _parse_fetched_pages(pages, "cells").select(
        explode("cells").alias("cell_text")
    )
    return (
        cells.groupBy(text)
        .agg(count("*").alias("n_cells"))
        .select("*", *alias_fields(parsed_values))
    )
