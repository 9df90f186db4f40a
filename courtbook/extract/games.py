"""Extract game results from the `tables` column of a league's game page, one per table row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    get,
    size,
    transform,
)

from courtbook.extract.tables import Fields, Section, all_of, body_rows, header
from courtbook.functions.arrays import find_first
from courtbook.functions.cells import as_integer, cell_at
from courtbook.functions.text import blank_to_null
from courtbook.functions.urls import url_param

# Matched against whole cells, since the search form above the results has similar, longer labels.
_RESULTS_HEADER = ("date", "winner", "opponent")


def games() -> Section:
    """Extract every listed game, including unplayed games and those without an id."""

    def is_results_table(table: Column) -> Column:
        return all_of(
            [array_contains(header(table), label) for label in _RESULTS_HEADER]
        )

    def parse_game_row(row: Column) -> Fields:
        cells = row["cells"]
        game_ids = transform(
            row["links"], lambda link: url_param(link["href"], "Gameid")
        )
        return {
            "game_id": get(array_compact(game_ids), 0),
            "date_raw": cells[0],
            "location": cells[1],
            "winner_display": blank_to_null(cells[3]),
            "winner_score": as_integer(cells[4]),
            "loser_display": blank_to_null(cells[5]),
            "loser_score": as_integer(cells[6]),
            "comment": coalesce(get(cells, 8), cell_at(cells, 7)),
        }

    table = find_first(col("tables"), is_results_table)
    return Section(body_rows(table, lambda cells: size(cells) >= 7), parse_game_row)
