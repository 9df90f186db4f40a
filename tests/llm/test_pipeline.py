import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support.frames import to_multiset, collect_dicts, make_df

QUESTION = "which of these twelve made up words is the answer to everything"


def as_documents(rows) -> list[tuple]:
    return [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(9)
    texts = {n: generate_text(rng, 60) for n in range(300)}
    toxic_ids = set(range(0, 300, 5))
    # "blorp" is a placeholder for a toxic term.
    texts |= {n: f"{texts[n]} blorp" for n in toxic_ids}
    texts |= {
        300: texts[1],
        301: texts[2].upper(),
        302: QUESTION,
        3: f"{texts[3]} {QUESTION}",
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=as_documents((n, text, "abc"[n % 3]) for n, text in texts.items()),
        labels=[(n, 1, int(n in toxic_ids)) for n in range(200)],
        benchmark=[(1, QUESTION)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(spark, SCHEMAS["documents"], []).dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(collect_dicts(docs))

    non_toxic, deduplicated, decontaminated = (
        {row["doc_id"]: row["text"] for row in rows} for rows in results[:3]
    )
    assert non_toxic == {n: text for n, text in texts.items() if n not in toxic_ids}
    assert non_toxic.keys() - deduplicated.keys() == {300, 301}
    assert deduplicated.keys() - decontaminated.keys() == {302}
    assert dict(decontaminated.items() - deduplicated.items()) == {
        3: texts[3].replace(QUESTION, "\n")
    }

    mixed, sharded = results[3:]
    word_counts = Counter()
    total = sum(len(text.split()) for text in decontaminated.values())
    for row in mixed:
        assert row["n_chars"] == len(row["text"])
        word_counts[row["source"]] += len(row["text"].split())
    assert word_counts == pytest.approx(
        {"a": total * 5 / 8, "b": total * 2 / 8, "c": total / 8}, abs=0.5
    )
    assert len(sharded) == len(mixed) and {row["shard"] for row in sharded} == set(
        range(40)
    )
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(docs)


@pytest.mark.parametrize(
    ("stage", "n_rows"), list(zip(dict(corpus_pipeline.STAGES), (9, 6, 9, None, 9)))
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, stage, n_rows
):
    docs = with_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], as_documents(EDGE_CASE_ROWS))
    )
    rows = collect_dicts(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, write_tables(spark, tmp_path))
    )
    assert rows and all(map(keeps_clashing_columns, rows))
    assert len(rows) == n_rows if n_rows else all(row["text"].strip() for row in rows)


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).count() == 0
