"""Validate rows against the constraints of a `TableSpec`, as a database would on insert."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType

from courtbook.schemas.tables import FIRST_LOAD, TableSpec
from courtbook.schemas.types import TEXT, struct
from courtbook.sources.archive import Tables
from courtbook.sources.workspace import materialize

VIOLATIONS = "violations"
VIOLATIONS_TYPE = ArrayType(struct(column_name=TEXT, rule=TEXT))


class Check(NamedTuple):
    """A column constraint and the predicate that is true when a row violates it."""

    column_name: str
    rule: str
    is_broken: Column


def _find_type_mismatches(df: DataFrame, spec: TableSpec) -> dict[str, DataType]:
    """Return the expected type of each column whose type in `df` differs from the spec."""
    actual = {field.name: field.dataType for field in df.schema}
    expected = {field.name: field.dataType for field in spec.schema}
    return {
        name: dtype
        for name, dtype in expected.items()
        if actual.get(name, dtype) != dtype
    }


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns present in `df`, in schema order and cast to the schema's types.

    Decimals are rounded from their printed value, half away from zero. Values that do not fit the
    target type become null; `build_column_checks` detects them.
    """
    casts = _find_type_mismatches(df, spec)
    return df.select(
        *[
            col(name).try_cast(casts[name]).alias(name) if name in casts else name
            for name in spec.schema.names
            if name in df.columns
        ]
    )


def _out_of_range(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DecimalType):
        # The smallest magnitude that overflows the precision after rounding.
        limit = 10 ** (dtype.precision - dtype.scale) - Decimal(5).scaleb(
            -dtype.scale - 1
        )
        return F.abs(value) >= float(limit)
    return value.isNotNull() & value.try_cast(dtype).isNull()


def build_column_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    """Build the table's row-level "required", "allowed" and "range" checks."""
    required = (
        *spec.key,
        *spec.required,
        *({FIRST_LOAD} & {*df.columns} & {*spec.schema.names}),
    )
    checks = [Check(name, "required", isnull(name)) for name in required]
    for name, values in spec.allowed.items():
        checks.append(Check(name, "allowed", ~col(name).isin(*values)))
    for name, dtype in _find_type_mismatches(df, spec).items():
        checks.append(Check(name, "range", _out_of_range(col(name), dtype)))
    return checks


def violates_any(checks: Sequence[Check]) -> Column:
    """Return a non-null boolean column that is true when a row fails any of `checks`."""
    return reduce(operator.or_, [check.is_broken for check in checks]).eqNullSafe(True)


def violations(checks: Sequence[Check]) -> Column:
    """Return an array with the `column_name` and `rule` of each check that a row fails."""
    violation_structs = [
        when(is_violated, F.struct(lit(column_name), lit(rule)))
        for column_name, rule, is_violated in checks
    ]
    return array_compact(array(*violation_structs)).cast(VIOLATIONS_TYPE)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in `n_rows`."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)


def join_parents(
    df: DataFrame, spec: TableSpec, tables: Tables
) -> tuple[DataFrame, list[Check]]:
    """Left-join `df` to its parent tables and return the result with the foreign key checks."""
    checks = []
    for rule, parent in spec.parents.items():
        match_col = f"_in_{parent.name}"
        parent_keys = tables.read(parent).select(
            *parent.key, lit(True).alias(match_col)
        )
        df = df.join(parent_keys, list(parent.key), "left")
        checks.append(Check(",".join(parent.key), rule, isnull(match_col)))
    return df, checks


def find_rejected_rows(df: DataFrame, spec: TableSpec, tables: Tables) -> DataFrame:
    """Return the rows that violate any table constraint, with all their `violations`.

    All rows with a duplicate key violate "unique", since there is no way to tell which is correct.
    The rejected rows are therefore exactly those with a rejected key.
    """
    joined_df, foreign_key_checks = join_parents(df, spec, tables)
    unique_check = Check(",".join(spec.key), "unique", isnotnull("n_rows"))
    checks = [*build_column_checks(df, spec), unique_check, *foreign_key_checks]
    # Materialize the duplicate keys so the planner sees they are small and avoids shuffling `df`.
    duplicate_keys = materialize(repeated_keys(df, spec.key), "repeated-keys")
    return (
        joined_df.join(duplicate_keys, list(spec.key), "left")
        .filter(violates_any(checks))
        .select(*df.columns, violations(checks).alias(VIOLATIONS))
    )
