"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's hash key select a directory cell, which points to a bucket covering a
range of keys. Each bucket is processed by one task, which sorts the entries by key and resolves
hash collisions by comparing bytes. Each distinct text gets its own position (`link`) in the key's
collision chain. Adding documents rewrites only the buckets that receive new documents or split.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    isnull,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from courtbook.llm.rows import (
    ROW_KEY_SCHEMA,
    literal_table,
    row_key,
    select_rows_by_key,
    text_or_empty,
)
from courtbook.operators.execution import with_column_once
from courtbook.operators.joins import join_summary
from courtbook.schemas.types import BIGINT, INT, TEXT, extend, struct
from courtbook.sources.store import Manifest, Store
from courtbook.sources.workspace import new_work_folder

# The directory is held in memory and broadcast, so it is capped at about a million cells.
# At this depth, buckets grow instead of splitting.
MAX_DEPTH = 20

_ROOT_BUCKET = 1
_DOCUMENT_SCHEMA = struct(
    doc_id=BIGINT,
    row_key=ROW_KEY_SCHEMA,
    length=INT,
    text_sha256=TEXT,
    key=BIGINT,
    content=BinaryType(),
)
_ENTRY_SCHEMA = extend(
    _DOCUMENT_SCHEMA, bucket=INT, version=INT, n_pages=INT, page=INT, link=INT
)


class Bucket(NamedTuple):
    """Bucket metadata: the index version that wrote it and its page count.

    Splitting cannot separate duplicates of the same text, so a bucket with an oversized chain is
    partitioned by document into overflow pages, which are processed independently.
    """

    version: int
    n_pages: int


class Directory:
    """Maps the first `depth` bits of a key to a bucket.

    In binary, a bucket id is a leading 1 followed by the bucket's key prefix.
    """

    def __init__(self):
        self.depth = 0
        self.cells = [_ROOT_BUCKET]

    def split(self, bucket_id: int) -> None:
        """Split a bucket in two, doubling the directory first if only one cell points to it."""
        local_depth = bucket_id.bit_length() - 1
        if local_depth == self.depth:
            self.cells = [cell for cell in self.cells for _ in range(2)]
            self.depth += 1
        half_size = 1 << self.depth - local_depth - 1
        start = (bucket_id - (1 << local_depth)) * 2 * half_size
        self.cells[start : start + 2 * half_size] = [2 * bucket_id] * half_size + [
            2 * bucket_id + 1
        ] * half_size


class TextIndex:
    """An incremental index that groups documents by text, ignoring whitespace.

    A bucket splits when it exceeds `bucket_keys` keys, and has one page per `bucket_keys` documents
    in its longest chain. Lowering `key_bits` causes more collisions but never affects results. An
    existing index retains the settings it was created with. Appends are atomic, and only one writer
    is supported at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, bucket_keys: int = 256, key_bits: int = 64
    ):
        self._store = Store(spark, root)
        settings = self._store.manifest().notes.get("settings", (bucket_keys, key_bits))
        self._bucket_keys, self._key_bits = settings

    def buckets(self) -> dict[int, Bucket]:
        return _buckets_from_manifest(self._store.manifest())

    def add(self, docs: DataFrame) -> None:
        """Append all rows of `docs` to the index. `doc_id` must be an integer."""
        manifest = self._store.manifest()
        version = manifest.number + 1
        existing_buckets = _buckets_from_manifest(manifest)
        new_df = self._documents(docs)
        existing_df = self._entries(manifest).select(*_DOCUMENT_SCHEMA.names)

        directory, buckets = Directory(), {}
        for stats in (
            self._loads(existing_df, new_df).orderBy("bucket").toLocalIterator()
        ):
            if stats.overfull:
                directory.split(stats.bucket)
            elif stats.has_new or stats.bucket not in existing_buckets:
                buckets[stats.bucket] = Bucket(
                    version, -(-stats.longest // self._bucket_keys)
                )
            else:
                buckets[stats.bucket] = existing_buckets[stats.bucket]

        changed_buckets = dict(buckets.items() - existing_buckets.items())
        segment = self._store.stage(
            "entries",
            _assign_chain_positions(
                existing_df.union(new_df), directory, changed_buckets
            ),
        )
        live_versions = {f"{bucket.version}" for bucket in buckets.values()}
        segments = {name: [] for name in manifest.datasets.keys() - live_versions} | {
            f"{version}": [segment]
        }
        serialized_buckets = [
            f"{bucket_id} {version} {n_pages}"
            for bucket_id, (version, n_pages) in buckets.items()
        ]
        settings = (self._bucket_keys, self._key_bits)
        self._store.commit(
            segments, manifest, buckets=serialized_buckets, settings=settings
        )

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

        Each duplicate group keeps the document whose original text has the most code points, with
        ties broken by lowest `doc_id`, nulls last. Rows with the same id and text have the same
        `kept` value.
        """
        is_kept = (col("row_key") == col("best.row_key")).alias("kept")
        keep_id = col("best.doc_id").alias("keep_id")
        return self._ranked().select(
            "doc_id", keep_id, "group_size", is_kept, "text_sha256"
        )

    def keep_only_best(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that rank first in their group, unchanged and once each."""
        return select_rows_by_key(docs, self._ranked().select("best.row_key"))

    def _documents(self, docs: DataFrame) -> DataFrame:
        text = text_or_empty()
        df = docs.select(col("doc_id").cast("long"), row_key(), length(text), text)
        df = df.toDF("doc_id", "row_key", "length", "text")
        normalized_text = regexp_replace("text", r"[\x20\x09-\x0D]+", "").cast("binary")
        key = xxhash64("content").bitwiseAND(-1 << 64 - self._key_bits)
        return (
            with_column_once(df, "content", normalized_text)
            .withColumns({"text_sha256": sha2("content", 256), "key": key})
            .select(*_DOCUMENT_SCHEMA.names)
        )

    def _entries(self, manifest: Manifest) -> DataFrame:
        """Read each bucket's entries from the segment containing its current version."""
        paths = [
            path
            for name in manifest.datasets
            for path in self._store.paths(name, manifest)
        ]
        versions = [
            (bucket_id, bucket.version)
            for bucket_id, bucket in _buckets_from_manifest(manifest).items()
        ]
        versions_df = literal_table(
            self._store.spark, versions, struct(bucket=INT, version=INT)
        )
        entries_df = self._store.read_paths(paths, _ENTRY_SCHEMA)
        return entries_df.join(
            broadcast(versions_df), ["bucket", "version"], "left_semi"
        )

    def _loads(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Compute load statistics for the root and both children of each `overfull` bucket."""

        def aggregate_by_bucket(stats_df: DataFrame) -> DataFrame:
            aggregations = (F.sum("n_keys"), F.max("longest"), F.max("has_new"))
            return (
                stats_df.groupBy("bucket")
                .agg(*aggregations)
                .toDF("bucket", *stats_df.columns[1:])
            )

        keys_df = existing_df.select("key", lit(False).alias("is_new"))
        keys_df = keys_df.union(new_df.select("key", lit(True)))
        chains_df = keys_df.groupBy("key").agg(
            lit(1).alias("n_keys"),
            count("*").alias("longest"),
            F.max("is_new").alias("has_new"),
        )
        deepest_bucket = (_key_prefix(MAX_DEPTH) + (1 << MAX_DEPTH)).alias("bucket")
        bucket_and_ancestors = array(
            *(shiftright("bucket", shift) for shift in range(MAX_DEPTH + 1))
        )
        stats_df = aggregate_by_bucket(
            chains_df.select(deepest_bucket, "n_keys", "longest", "has_new")
        )
        stats_df = aggregate_by_bucket(
            stats_df.withColumn("bucket", explode(bucket_and_ancestors))
        )

        n_parent_keys = F.sum("n_keys").over(
            Window.partitionBy(shiftright("bucket", 1))
        )
        exists = (n_parent_keys > self._bucket_keys) | (col("bucket") == _ROOT_BUCKET)
        needs_split = (col("n_keys") > self._bucket_keys) & (
            col("bucket") < 1 << MAX_DEPTH
        )
        return stats_df.withColumns({"exists": exists, "overfull": needs_split}).filter(
            col("exists")
        )

    def _ranked(self) -> DataFrame:
        """Return each entry with its duplicate group's `group_size` and `best` document."""
        entries_df = self._entries(self._store.manifest())
        # Chain positions are local to each overflow page. Reconcile them using one row per link.
        global_links_df = (
            entries_df.filter(col("n_pages") > 1)
            .select("key", "page", "link", "content")
            .distinct()
            .withColumn(
                "shared",
                dense_rank().over(Window.partitionBy("key").orderBy("content")),
            )
        )
        members_df = join_summary(
            entries_df.drop("content"),
            global_links_df.drop("content"),
            ["key", "page", "link"],
            "left",
        ).withColumn("link", coalesce("shared", "link"))

        sort_key = F.struct(-col("length"), isnull("doc_id"), "doc_id", "row_key")
        groups_df = members_df.groupBy("key", "link").agg(
            count("*").alias("group_size"), F.min(sort_key).alias("best")
        )
        return join_summary(members_df, groups_df, ["key", "link"])


def exact_duplicate_groups(docs: DataFrame, **settings: int) -> DataFrame:
    """Build a new index of `docs` in the shared workspace and return its `TextIndex.groups`.

    Null, empty and whitespace-only texts are treated as equal. Texts are compared in full,
    regardless of length. Duplicate rows each count toward `group_size`. Other columns are ignored.
    """
    return _build_index(docs, settings).groups()


def remove_exact_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per group from `exact_duplicate_groups`."""
    return _build_index(docs, settings).keep_only_best(docs)


def _build_index(docs: DataFrame, settings: dict[str, int]) -> TextIndex:
    index = TextIndex(
        docs.sparkSession, new_work_folder(docs.sparkSession, "text-index"), **settings
    )
    index.add(docs)
    return index


def _buckets_from_manifest(manifest: Manifest) -> dict[int, Bucket]:
    parsed_buckets = (
        map(int, line.split()) for line in manifest.notes.get("buckets", [])
    )
    return {
        bucket_id: Bucket(version, n_pages)
        for bucket_id, version, n_pages in parsed_buckets
    }


def _key_prefix(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth).cast("int") if depth else lit(0)


def _assign_chain_positions(
    docs: DataFrame, directory: Directory, buckets: dict[int, Bucket]
) -> DataFrame:
    """Select the documents in `buckets` and assign each a page and a chain position (`link`)."""
    cells = [
        (cell, bucket_id, *buckets[bucket_id])
        for cell, bucket_id in enumerate(directory.cells)
        if bucket_id in buckets
    ]
    schema = struct(cell=INT, bucket=INT, version=INT, n_pages=INT)
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    return (
        docs.withColumn("cell", _key_prefix(directory.depth))
        .join(broadcast(literal_table(docs.sparkSession, cells, schema)), "cell")
        .withColumn("page", pmod("row_key.content", "n_pages").cast("int"))
        .repartition("bucket", "page")
        .withColumn("link", dense_rank().over(chain_window))
        .select(*_ENTRY_SCHEMA.names)
    )
