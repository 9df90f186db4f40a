import re
import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from courtbook.schemas.tables import TOPIC_MESSAGES
from courtbook.schemas.types import INT, TEXT, struct
from courtbook.sources.broker import (
    FolderBroker,
    KafkaBroker,
    broker_at,
    from_kafka_records,
    to_kafka_records,
)
from courtbook.sources.files import Folder
from courtbook.sources.keyed_log import KeyedLog
from courtbook.sources.store import Store
from courtbook.sources.workspace import get_shared_folder, new_work_folder
from tests.support.frames import at, to_multiset, make_df, collect_tuples
from tests.support.messages import delivery

NUMBER_SCHEMA = struct(n=INT)


def test_staged_data_is_invisible_until_committed(spark, tmp_path):
    store = Store(spark, str(tmp_path / "with space"))
    assert store.read("a", NUMBER_SCHEMA).isEmpty()
    first_version_df = store.replace("a", make_df(spark, NUMBER_SCHEMA, [(1,)]))
    old_paths = store.paths("a")

    staged_paths = {
        name: [store.stage(name, make_df(spark, NUMBER_SCHEMA, [(2,)]))]
        for name in "ab"
    }
    assert (collect_tuples(store.read("a", NUMBER_SCHEMA)), store.paths("b")) == (
        [(1,)],
        [],
    )
    store.commit(staged_paths, day=3)
    assert (
        collect_tuples(store.read("a", NUMBER_SCHEMA))
        == collect_tuples(store.read("b", NUMBER_SCHEMA))
        == [(2,)]
    )
    assert store.manifest().notes == {"day": 3}
    assert collect_tuples(first_version_df) == [(1,)]
    assert store.superseded_paths() == old_paths


def test_copied_store_is_independent_of_the_original(spark, tmp_path):
    Store(spark, str(tmp_path / "old")).replace(
        "a", make_df(spark, NUMBER_SCHEMA, [(1,)])
    )
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "old", tmp_path / "new"))
    )
    assert collect_tuples(copied_store.read("a", NUMBER_SCHEMA)) == [(1,)]
    assert all(
        path.startswith(copied_store.folder.path) for path in copied_store.paths("a")
    )


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("sub/note", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("sub/note", "second")
    assert folder.read_text("sub/note") == "première"


def test_keyed_log_compacts_small_deltas_without_rewriting_large_base(spark, tmp_path):
    log = KeyedLog(
        "log",
        struct(key=INT, version=INT, value=TEXT),
        ["key"],
        ["version"],
        max_folders=2,
    )
    store = Store(spark, str(tmp_path))
    base_df = spark.range(5000).selectExpr(
        "int(id) AS key", "0 AS version", "sha(string(id)) AS value"
    )
    store.commit({"log": log.stage(store, base_df)})
    (base_path,) = store.paths("log")
    for change in [(1, 2, "new"), (1, 1, "late"), (-1, 1, None)]:
        store.commit({"log": log.stage(store, make_df(spark, log.schema, [change]))})
        assert len(store.paths("log")) == 2 and store.paths("log")[0] == base_path
    assert to_multiset(log.read(store).filter("version > 0")) == to_multiset(
        [(1, 2, "new"), (-1, 1, None)]
    )

    store.commit({"log": log.stage(store, base_df)})
    assert len(store.paths("log")) == 1 and log.read(store).count() == 5001


def make_fake_spark_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folders_are_unique_and_under_checkpoint_dir():
    session = make_fake_spark_session({"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert new_work_folder(session, "x").startswith("hdfs://shared/work/courtbook/x-")
    assert new_work_folder(session, "x") != new_work_folder(session, "x")


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_spark_session({}))


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = make_df(
        spark,
        TOPIC_MESSAGES,
        [
            delivery("t", '{"name": "Éva"}', msg_key="é"),
            delivery("t", "", msg_key=None),
        ],
    )
    kafka_df = to_kafka_records(sent_df)
    assert kafka_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    received_df = from_kafka_records(
        kafka_df.selectExpr("*", "1 AS partition", "5L AS offset", "now() AS timestamp")
    )
    assert received_df.dtypes == sent_df.dtypes
    content_columns = ["topic", "msg_key", "payload"]
    assert collect_tuples(received_df, *content_columns) == collect_tuples(
        sent_df, *content_columns
    )


def test_broker_is_selected_by_uri_scheme():
    assert broker_at("kafka://a:9092,b:9092") == KafkaBroker("a:9092,b:9092")
    assert broker_at("s3a://bucket/broker") == FolderBroker("s3a://bucket/broker")
