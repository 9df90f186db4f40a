"""Endpoint registry for dispatching queries by a user-supplied name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtbook.operators.ordered import ROW_NO
from courtbook.reports import answers
from courtbook.sources.archive import Tables


@dataclass(frozen=True)
class Endpoint:
    """A report endpoint: the `parameters` that identify a request, and its query function."""

    parameters: tuple[str, ...]
    answer: Callable[..., DataFrame]

    def answer_all(self, tables: Tables) -> DataFrame:
        """Run the query unfiltered, returning results for all parameter values."""
        return self.answer(tables, **dict.fromkeys(self.parameters))


ENDPOINTS = {
    "seasons": Endpoint((), answers.seasons),
    "teams": Endpoint(("gender", "league"), answers.teams),
    "standings": Endpoint(("gender", "season", "league"), answers.standings),
    "team": Endpoint(("gender", "team_key"), answers.team),
    "roster": Endpoint(("gender", "team_key", "season"), answers.roster),
    "player": Endpoint(("gender", "person_key"), answers.player),
    "leaders": Endpoint(("gender", "season", "league", "stat"), answers.leaders),
    "games": Endpoint(("gender", "season"), answers.games),
}


def ask(tables: Tables, endpoint: str, **parameters: object) -> DataFrame:
    """Run the named endpoint's query and sort the result for display."""
    if endpoint not in ENDPOINTS:
        raise ValueError(
            f"endpoint must be one of {tuple(ENDPOINTS)}, got {endpoint!r}"
        )
    df = ENDPOINTS[endpoint].answer(tables, **parameters)
    order = [
        name for name in (*ENDPOINTS[endpoint].parameters, ROW_NO) if name in df.columns
    ]
    return df.orderBy(*order)
