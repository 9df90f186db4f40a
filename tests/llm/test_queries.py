"""Check the corpus queries against SQL or brute-force references on the sample tables."""

import inspect
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from courtbook.definitions import load_sql_definition
from courtbook.llm import queries
from tests.llm.corpus import SCHEMAS, split_words, write_tables
from tests.llm.test_language_model import scores_by_brute_force
from tests.llm.test_simhash import groups_by_brute_force
from tests.support.frames import (
    to_multiset,
    collect_dicts,
    get_executed_plan,
    collect_tuples,
)

QUERY_NAMES = [
    name
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def nulls_only(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("nulls"), **dict.fromkeys(SCHEMAS, [{}, {}])
    )


@pytest.fixture(scope="module")
def texts(tiny_data) -> dict[int, str]:
    docs = pq.read_table(f"{tiny_data}/documents.parquet")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.benchmark_overlaps,
        queries.texts_without_boilerplate,
    ],
)
def test_queries_match_reference_sql(spark, small_data, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{small_data}/{table}.parquet'"
        )
    expected = connection.execute(load_sql_definition(query))
    actual = query(spark, small_data)
    assert actual.columns == [column[0] for column in expected.description]
    assert to_multiset(actual) == to_multiset(expected.fetchall())


def test_near_duplicates_match_brute_force(spark, tiny_data, texts):
    expected = groups_by_brute_force(list(texts.items()))
    assert to_multiset(queries.near_duplicates(spark, tiny_data)) == to_multiset(
        [
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ]
    )


def test_language_model_scores_approximate_exact_count_scores(spark, tiny_data, texts):
    training = {n: text for n, text in texts.items() if zlib.crc32(b"%d" % n) % 7 != 2}
    expected = scores_by_brute_force(
        list(training.values()), list(texts.values()), 2, 1000
    )
    expected = dict(zip(texts, expected))
    rows = collect_dicts(queries.language_model_scores(spark, tiny_data))
    assert len(rows) == len(texts)
    assert {row["train_tokens"] for row in rows} == {
        sum(expected[n][0] for n in training)
    }
    errors = []
    for row in rows:
        *exact_fields, score = expected[row["doc_id"]]
        assert row["held_out"] == (row["doc_id"] not in training)
        assert [row["n_tokens"], row["n_known"], row["base_score"]] == pytest.approx(
            exact_fields
        )
        errors.append(abs(row["score"] / score - 1))
    # The filter bounds the error rate per key, not per document: a text can repeat an affected key.
    assert np.mean(errors) < 0.003 and np.quantile(errors, 0.99) < 0.01


def test_toxicity_is_predicted_for_held_out_documents(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = collect_dicts(queries.toxicity_scores(spark, str(data_root / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    predictions_by_label = defaultdict(list)
    for row in rows:
        if row["held_out"]:
            predictions_by_label[label_by_id.get(row["doc_id"])].append(
                row["predicted"]
            )
    assert (
        np.mean(predictions_by_label[1]) > 0.85
        and np.mean(predictions_by_label[0]) < 0.01
    )


def test_source_mix_allocates_full_word_budget(spark, tiny_data, texts):
    rows = collect_dicts(queries.source_mix(spark, tiny_data))
    sampled_words = Counter()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["size"] == len(split_words(texts[row["doc_id"]]))
        assert row["taken"] <= 3 * row["size"]
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row["size"] for row in rows)
    )


def test_shards_are_balanced_and_checksums_match(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    assignments = queries.shard_assignments(spark, small_data)
    sizes = Counter()
    assert to_multiset(
        assignments, "doc_id", "text_crc32", "law", "grown_shard"
    ) == to_multiset(
        [
            (n, zlib.crc32(text.encode()), "bytes", None)
            for n, text in zip(docs["doc_id"], docs["text"])
        ]
    )
    for shard, size in collect_tuples(assignments, "shard", "size"):
        sizes[shard] += size
    assert sizes == pytest.approx(
        dict.fromkeys(range(40), sizes.total() / 40), rel=0.01
    )


def test_detects_all_licence_notices_in_sample_data(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected_ids = {
        (n,)
        for n, text in zip(docs["doc_id"], docs["text"])
        if re.search("[Ll]icense|rights reserved", text)
    }
    actual = queries.document_licences(spark, small_data).where("size(licences) > 0")
    assert expected_ids and set(collect_tuples(actual, "doc_id")) == expected_ids


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.shard_assignments])
def test_no_python_runs_on_executors(spark, tiny_data, query):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_executed_plan(query(spark, tiny_data))
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_preserves_row_count_for_all_null_input(spark, nulls_only, name):
    assert len(getattr(queries, name)(spark, nulls_only).collect()) == 2
