from pyspark.sql.functions import hll_sketch_estimate

from courtbook.llm.line_dedup import (
    find_boilerplate_lines,
    line_occurrences,
    merge_sketches,
    remove_boilerplate,
    site_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset, collect_dicts, collect_tuples


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    cases = [
        (
            (1, "Home\nfirst\n\n Home\r\ntwo sites\nHome", "a"),
            "first\n\ntwo sites",
            6,
            3,
        ),
        ((2, "\tHome", "b"), "", 1, 1),
        ((2, "two sites\n\nhome\nHome\n", None), "two sites\n\nhome\n", 5, 1),
        ((None, "Home\ntwo sites", None), "two sites", 2, 1),
        ((None, "Home\ntwo sites", None), "two sites", 2, 1),
        (
            (3, "mine\nHome\n" * 50_000 + "end", "c"),
            "mine\n" * 50_000 + "end",
            100_001,
            50_000,
        ),
        ((4, None, "c"), None, 0, 0),
        ((5, "", "d"), "", 1, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row for row, *_ in cases]), "n_lines"
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert to_multiset(
        cleaned, "doc_id", "text", "n_lines", "n_removed"
    ) == to_multiset([(row[0], *expected) for row, *expected in cases])
    assert all(map(keeps_clashing_columns, collect_dicts(cleaned)))


def test_uses_exact_counts_when_merged_sketch_estimate_is_near_threshold(spark):
    site_counts = [50, 600, *range(990, 1011), 2000]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(2000)
    ]
    crawls = [
        line_occurrences(documents(spark, batch)) for batch in (rows[:900], rows[500:])
    ]
    sketches = merge_sketches(*map(site_sketches, crawls))
    estimates = collect_tuples(sketches.select(hll_sketch_estimate("sketch")))
    assert sorted(n for (n,) in estimates) != site_counts

    boilerplate = find_boilerplate_lines(
        crawls[0].union(crawls[1]), sketches, min_sites=1000
    )
    *near_threshold, (max_count, is_exact) = sorted(
        collect_tuples(boilerplate, "n_sites", "is_exact")
    )
    assert near_threshold == [(n, True) for n in range(1000, 1011)]
    assert abs(max_count - 2000) < 200 and not is_exact


def test_input_without_boilerplate_is_unchanged(spark):
    for rows in (EDGE_CASE_ROWS, []):
        cleaned = remove_boilerplate(documents(spark, rows), min_sites=2)
        assert to_multiset(cleaned, "doc_id", "text", "source") == to_multiset(rows)
