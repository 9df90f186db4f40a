import shlex

import pytest

from courtbook import cli
from courtbook.schemas.tables import SITE_PAGES
from tests.support.crawl import CRAWL
from tests.support.frames import collect_tuples, write_archive

LOAD_ARGS = "--raw @raw --curated @curated --warehouse @warehouse"
INGEST_COMMANDS = [
    "scrape --pages @site_pages.parquet --broker @broker",
    "land --broker @broker --raw @raw --drain",
]


@pytest.fixture
def courtbook(spark, tmp_path, capsys):
    """Provide a CLI runner that expands "@" to the test's temp directory and returns stdout."""

    def run_command(command: str) -> str:
        cli.run(
            spark,
            cli.parse_arguments(shlex.split(command.replace("@", f"{tmp_path}/"))),
        )
        return capsys.readouterr().out

    write_archive(tmp_path, {SITE_PAGES: CRAWL})
    (tmp_path / "teams.csv").write_text(
        "team_key,league,division,display_name\nElm,NRTH,,Elm Tech\n"
    )
    run_command("setup --warehouse @warehouse --teams @teams.csv")
    return run_command


def test_sql_query_and_export_commands(spark, courtbook, tmp_path):
    statement = "'SELECT display_name FROM dim_team WHERE gender = :g'"
    assert (
        courtbook(f"sql {statement} g=WBB --warehouse @warehouse").count("Elm Tech")
        == 1
    )
    courtbook("query list_teams --tables @warehouse --save @saved")
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert collect_tuples(saved_df, "display_name") == [("Elm Tech",)] * 2
    assert str(tmp_path / "site") in courtbook(
        "export --warehouse @warehouse --output @site"
    )


def test_stream_and_compact_commands(courtbook, tmp_path):
    for command in INGEST_COMMANDS:
        courtbook(command)
    courtbook(
        "stream standings --broker @broker --warehouse @warehouse --output @live --drain"
    )
    courtbook("compact --raw @raw --output @compacted")
    assert list(tmp_path.glob("live/standings/*/*.parquet"))
    assert len(list(tmp_path.glob("compacted/lines/*/topic=*"))) == 3
