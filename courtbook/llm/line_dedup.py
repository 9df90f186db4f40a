"""Line-level deduplication that removes boilerplate shared by many sites.

Only the number of distinct sites matters, not how often a site repeats a line. Text is split on
line feeds, and lines are trimmed of surrounding whitespace and compared by a 64-bit hash. Blank
lines are never treated as boilerplate.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from courtbook.llm.rows import pack_rows, row_key, unpack_rows
from courtbook.llm.words import WHITE_SPACE
from courtbook.operators.execution import with_column_once
from courtbook.operators.joins import join_summary
from courtbook.sources.workspace import materialize

# HyperLogLog sketches use 2 ** 10 registers, giving a standard error of 3.25%.
SKETCH_BITS = 10


def line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return `row_key`, `site_hash`, `line_number` and `line_hash` for each non-blank line."""
    lines = docs.select(
        row_key().alias("row_key"),
        xxhash64(site).alias("site_hash"),
        split("text", "\n"),
    ).toDF("row_key", "site_hash", "lines")
    # Hash lines before exploding to avoid copying the document into every output row.
    trimmed = transform("lines", lambda line: btrim(line, lit(WHITE_SPACE.decode())))
    hashes = transform(trimmed, lambda line: when(line != "", xxhash64(line)))
    exploded = lines.select("row_key", "site_hash", posexplode(hashes))
    return exploded.toDF("row_key", "site_hash", "line_number", "line_hash").dropna(
        subset="line_hash"
    )


def site_sketches(occurrences: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the sites for each `line_hash`, using partial aggregation."""
    sketch = hll_sketch_agg("site_hash", SKETCH_BITS).alias("sketch")
    return occurrences.groupBy("line_hash").agg(sketch)


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several crawls, equivalent to sketching their combined data."""
    combined = reduce(DataFrame.unionByName, sketches)
    return combined.groupBy("line_hash").agg(hll_union_agg("sketch").alias("sketch"))


def find_boilerplate_lines(
    occurrences: DataFrame, sketches: DataFrame, min_sites: int, margin: float = 0.25
) -> DataFrame:
    """Return each `line_hash` found on at least `min_sites` sites, with `n_sites` and `is_exact`.

    Lines whose estimate is within a relative `margin` of the threshold (by default, more than seven
    standard errors) get an exact distinct count. A line's sites are never collected into one row.
    """
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates = estimates.filter(col("n_sites") >= min_sites * (1 - margin))
    candidates = materialize(candidates, "widespread-lines")
    is_above_margin = col("n_sites") > min_sites * (1 + margin)
    exact_counts = (
        join_summary(
            occurrences, candidates.filter(~is_above_margin), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site_hash").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_above_margin).withColumn(
        "is_exact", lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))


def remove_boilerplate(
    docs: DataFrame, *, site: str = "source", min_sites: int = 10, margin: float = 0.25
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `text`; add `n_lines` and `n_removed`.

    No rows are dropped, even if their text becomes empty, and all other lines are unchanged. Null
    text stays null and has zero lines. Rows with a null `site` count as a single site, and
    duplicate rows do not increase the site count.
    """
    occurrences = materialize(line_occurrences(docs, site), "lines")
    boilerplate = find_boilerplate_lines(
        occurrences, site_sketches(occurrences), min_sites, margin
    )
    removals = (
        occurrences.join(
            materialize(boilerplate, "boilerplate"), "line_hash", "left_semi"
        )
        .groupBy("row_key")
        .agg(sort_array(collect_set("line_number")).alias("removed"))
    )
    removals = materialize(removals, "removals")
    rows = pack_rows(docs, row_key=row_key()).join(removals, "row_key", "left")
    rows = with_column_once(rows, "lines", split("row.text", "\n"))

    retained_slices = zip_with(
        array_prepend("removed", -1),
        array_append("removed", size("lines")),
        lambda prev_index, next_index: F.slice(
            "lines", prev_index + 2, next_index - prev_index - 1
        ),
    )
    return unpack_rows(
        rows,
        text=coalesce(array_join(flatten(retained_slices), "\n"), "row.text"),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_removed=coalesce(array_size("removed"), lit(0)).cast("long"),
    )
