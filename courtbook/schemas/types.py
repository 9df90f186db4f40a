"""Short names for the column types in use, and ways to build schemas from them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Three integer digits, so that a perfect 100.000 percent fits.
PERCENT = DecimalType(6, 3)
RATE = DecimalType(5, 2)


def struct(**fields: DataType) -> StructType:
    """A struct of nullable fields, in the order given."""
    return StructType([StructField(name, kind) for name, kind in fields.items()])


def extend(schema: StructType, /, **fields: DataType) -> StructType:
    """A copy of `schema` with more fields at its end."""
    return StructType([*schema.fields, *struct(**fields).fields])


def null_of(field: StructField) -> Column:
    """A null with the field's name and type."""
    return lit(None).cast(field.dataType).alias(field.name)


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """The part of `schema` that dotted `paths` name; a path passes through arrays."""
    wanted: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        wanted.setdefault(name, []).append(rest)

    def narrowed(kind: DataType, rests: list[str]) -> DataType:
        if "" in rests:
            return kind
        if isinstance(kind, ArrayType):
            return ArrayType(narrowed(kind.elementType, rests))
        return prune_schema(kind, rests)

    return struct(
        **{name: narrowed(schema[name].dataType, wanted[name]) for name in wanted}
    )
