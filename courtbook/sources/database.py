"""Read and write SQL database tables over JDBC.

Statements use standard SQL supported by PostgreSQL 15 or later and Apache Derby.
"""

import math
import os
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from courtbook.schemas.tables import TableSpec
from courtbook.sources.workspace import is_local_mode

SETTINGS_PREFIX = "spark.courtbook.database."
_SETTINGS = ("url", "user", "password")

_TABLE_NAME_PATTERN = r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?"
_MODES = ("append", "overwrite")
_LOAD_ATTEMPTS = 3
_MIN_ROWS_PER_READER = 2_000

# Text that is compared or sorted needs a bounded type: Derby's default, CLOB, allows neither.
TEXT_KEY_SQL_TYPE = "VARCHAR(32672)"


def quoted(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(_TABLE_NAME_PATTERN, table, re.ASCII):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def compute_text_partition_bounds(low: str, high: str, n_partitions: int) -> list[str]:
    """Return evenly spaced partition bounds between two strings.

    Interpolates on the three characters after their common prefix.
    """
    prefix = os.path.commonprefix([low, high])
    weights = (96**2, 96, 1)

    def to_number(text: str) -> int:
        digits = (min(max(ord(char) - 32, 0), 95) for char in text[len(prefix) :])
        return sum(digit * weight for digit, weight in zip(digits, weights))

    start = to_number(low)
    span = to_number(high) - to_number(low)
    bounds = (start + span * i // n_partitions for i in range(1, n_partitions))
    return [
        prefix + "".join(chr(32 + n // weight % 96) for weight in weights)
        for n in bounds
    ]


def build_upsert_statements(
    target: str,
    staging: str,
    column_types: Mapping[str, str],
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    varchar_columns: Collection[str] = (),
) -> list[str]:
    """Build the SQL to upsert `staging` into `target`. `column_types` maps names to Spark types.

    New keys use a separate INSERT because Derby's MERGE cannot populate generated columns. It also
    needs an explicit cast to assign staged text to the target's `varchar_columns`.
    """
    conditions = []
    for key in keys:
        conditions.append(f"t.{quoted(key)} = s.{quoted(key)}")
        if column_types[key] == "string":
            # Some databases ignore trailing spaces in string comparisons.
            conditions.append(f"LENGTH(t.{quoted(key)}) = LENGTH(s.{quoted(key)})")
    join_condition = " AND ".join(conditions)
    column_list = ", ".join(map(quoted, column_types))

    def build_source_expr(name: str) -> str:
        expr = f"s.{quoted(name)}"
        return (
            f"CAST({expr} AS {TEXT_KEY_SQL_TYPE})" if name in varchar_columns else expr
        )

    update_columns = [
        name for name in column_types if name not in (*keys, *insert_only)
    ]
    assignments = ", ".join(
        f"{quoted(name)} = {build_source_expr(name)}" for name in update_columns
    )
    update_sql = (
        f"MERGE INTO {target} t USING {staging} s ON {join_condition}"
        f" WHEN MATCHED THEN UPDATE SET {assignments}"
    )
    insert_sql = (
        f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staging} s"
        f" WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {join_condition})"
    )
    return [update_sql, insert_sql] if update_columns else [insert_sql]


def _resolve_catalog_entry(statement, table: str) -> tuple:
    """Return the JDBC metadata and the table's schema and name as stored in the catalog."""
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    identifier = (
        table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
    )
    schema, _, name = identifier.rpartition(".")
    return metadata, schema or connection.getSchema(), name


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` holds `user`, `password` and other JDBC options.

    `prefix` is prepended to the names of warehouse tables and views.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    prefix: str = ""

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database that `spark.courtbook.database.url`, `.user` and `.password` name."""
        settings = {
            key: spark.conf.get(SETTINGS_PREFIX + key, None) for key in _SETTINGS
        }
        url = settings.pop("url")
        if not url:
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return cls(spark, url, {key: value for key, value in settings.items() if value})

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to an empty one in local mode.

        The fallback is an in-memory Derby database that other processes cannot access.
        """
        if spark.conf.get(f"{SETTINGS_PREFIX}url", None) or not is_local_mode(spark):
            return cls.from_settings(spark)
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:courtbook-{uuid.uuid4().hex};create=true")

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. Unqualified names resolve to the current schema."""
        with self._transaction() as statement:
            metadata, schema, name = _resolve_catalog_entry(statement, table)
            return metadata.getTables(None, schema, name, None).next()

    def index_names(self, table: str) -> set[str]:
        """Return the table's index names in lowercase."""
        with self._transaction() as statement:
            metadata, schema, name = _resolve_catalog_entry(statement, table)
            indexes = metadata.getIndexInfo(None, schema, name, False, True)
            return {
                indexes.getString("INDEX_NAME").lower()
                for _ in iter(indexes.next, False)
            }

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def count(self, table: str) -> int:
        return self._values(f"SELECT COUNT(*) FROM {_validate_table_name(table)}")[0]

    def write(
        self, df: DataFrame, table: str, mode: str = "append", keys: Sequence[str] = ()
    ) -> None:
        """Append to or overwrite a table over parallel connections, creating it if missing.

        An existing table is updated from a staging table in one transaction, preserving its indexes
        and constraints. `keys` lists the columns later used for joins or partitioned reads.
        """
        if mode not in _MODES:
            raise ValueError(f"mode must be one of {_MODES}, got {mode!r}")
        if not self.has_table(table):
            self._load(df, table, keys)
            return
        staging = f"{table}_stage"
        columns = ", ".join(map(quoted, df.columns))
        self._load(df, staging, keys)
        self.execute(
            *([f"DELETE FROM {table}"] if mode == "overwrite" else []),
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
            f"DROP TABLE {staging}",
        )

    def create_keyed(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Create or replace a table from `df` and index it on `keys` for upserts."""
        self._load(df, table, keys)
        # Derby treats "a" and "a " as equal, so it relies on the upsert alone to keep keys unique.
        index_type = "INDEX" if self.is_derby else "UNIQUE INDEX"
        index_name = f"{table.rpartition('.')[2]}_key"
        columns = ", ".join(map(quoted, keys))
        self.execute(f"CREATE {index_type} {index_name} ON {table} ({columns})")

    def upsert(
        self,
        df: DataFrame,
        target: str,
        keys: Sequence[str],
        insert_only: Sequence[str] = (),
    ) -> None:
        """Upsert `df` into `target` on `keys`, excluding `insert_only` columns from updates.

        Spark loads `<target>_stage` in parallel, overwriting any data from an interrupted run. It
        is then merged and dropped in one transaction, so a failure leaves the target unchanged.
        """
        staging = f"{target}_stage"
        self._load(df, staging, keys)
        dtypes = dict(df.dtypes)
        key_lengths = [
            f"LENGTH({quoted(key)})" for key in keys if dtypes[key] == "string"
        ]
        group_by = ", ".join([*map(quoted, keys), *key_lengths])
        duplicates_sql = (
            f"SELECT COUNT(*) FROM {staging} GROUP BY {group_by} HAVING COUNT(*) > 1"
        )
        if self._values(f"{duplicates_sql} FETCH FIRST ROW ONLY"):
            raise ValueError(f"the rows for {target} repeat a key")
        varchar_columns = self._bounded_text_columns(target) if self.is_derby else ()
        statements = build_upsert_statements(
            target, staging, dtypes, keys, insert_only, varchar_columns
        )
        self.execute(*statements, f"DROP TABLE {staging}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a warehouse table from this database."""
        return self.read_table(self.prefix + spec.name, spec.key[0]).select(
            *spec.schema.names
        )

    def read_table(self, table: str, partition_column: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on `partition_column`."""
        # Non-key string columns are CLOBs in Derby, which it cannot compare, so disable pushdown.
        pushdown = str(not self.is_derby).lower()
        properties = {
            "fetchsize": "10000",
            "pushDownPredicate": pushdown,
            **self.properties,
        }
        predicates = self._ranges(_validate_table_name(table), quoted(partition_column))
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _load(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Overwrite `table` with `df` and verify the row count.

        Tasks commit independently, so a task retried after committing writes duplicates. The load
        is retried if the row count does not match.
        """
        options = {"numPartitions": str(self.max_connections), "batchsize": "10000"}
        text_keys = [
            name for name, dtype in df.dtypes if name in keys and dtype == "string"
        ]
        if text_keys:
            options["createTableColumnTypes"] = ", ".join(
                f"`{k}` {TEXT_KEY_SQL_TYPE}" for k in text_keys
            )
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            df.write.jdbc(
                self.url,
                _validate_table_name(table),
                "overwrite",
                {**options, **self.properties},
            )
            if self.count(table) == expected_count:
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were written to it"
        )

    def _bounded_text_columns(self, table: str) -> set[str]:
        with self._transaction() as statement:
            metadata, schema, name = _resolve_catalog_entry(statement, table)
            columns = metadata.getColumns(None, schema, name, None)
            return {
                columns.getString("COLUMN_NAME")
                for _ in iter(columns.next, False)
                if columns.getString("TYPE_NAME") == "VARCHAR"
            }

    def _values(self, query: str) -> list:
        """Fetch the first column of a query's result. Use only for small result sets."""
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            return [result.getObject(1) for _ in iter(result.next, False)]

    def _ranges(self, table: str, column: str) -> list[str]:
        """Build predicates that partition a string or integer column into equal-width ranges."""
        n_partitions = min(
            math.ceil(self.count(table) / _MIN_ROWS_PER_READER), self.max_connections
        )
        (low,) = self._values(f"SELECT MIN({column}) FROM {table}")
        (high,) = self._values(f"SELECT MAX({column}) FROM {table}")
        if n_partitions < 2 or low == high:
            return ["1 = 1"]
        if isinstance(low, str):
            # Sort the bounds in the database so that they follow its collation.
            values_sql = ", ".join(
                f"({literal(bound)})"
                for bound in compute_text_partition_bounds(low, high, n_partitions)
            )
            sorted_bounds = self._values(
                f"SELECT cut FROM (VALUES {values_sql}) AS cuts (cut) ORDER BY cut"
            )
            bounds = list(map(literal, sorted_bounds))
        else:
            bounds = [
                low + (high - low) * i // n_partitions for i in range(1, n_partitions)
            ]
        inner_ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"({column} < {bounds[0]} OR {column} IS NULL)",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on any failure."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
