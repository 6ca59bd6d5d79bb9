"""Non-destructive schema evolution for served tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from chainloom.sources.tables import PartitionedTable

# Lossless type widenings that Spark supports when reading Parquet.
WIDER_TYPES = {
    ByteType(): {ShortType(), IntegerType(), LongType(), DoubleType()},
    ShortType(): {IntegerType(), LongType(), DoubleType()},
    IntegerType(): {LongType(), DoubleType()},
    FloatType(): {DoubleType()},
}


@dataclass(frozen=True)
class SchemaChanges:
    """The differences between a table's current schema and a target schema."""

    added: list[str]
    widened: list[str]
    destructive: dict[str, str]
    """Maps each column whose change could lose data or break a reader to the reason."""


class DestructiveChangeError(ValueError):
    """Raised when a schema change cannot be applied in place and needs a new table version."""

    def __init__(self, reasons: dict[str, str]) -> None:
        super().__init__(
            "; ".join(f"{column} {reason}" for column, reason in reasons.items())
        )
        self.columns = list(reasons)


def _is_widening(old: DataType, new: DataType) -> bool:
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    return new in WIDER_TYPES.get(old, ())


def compare_schemas(current: StructType, target: StructType) -> SchemaChanges:
    """Classify schema differences as added columns, widened types or destructive changes."""
    old_types = {field.name: field.dataType for field in current.toNullable()}
    dropped = {
        name: "would be dropped" for name in old_types if name not in target.names
    }
    changes = SchemaChanges([], [], dropped)
    for field in target.toNullable():
        old = old_types.get(field.name)
        new = field.dataType
        if old is None and target[field.name].nullable:
            changes.added.append(field.name)
        elif old is None:
            changes.destructive[field.name] = (
                "cannot be required, as stored rows lack it"
            )
        elif old != new and _is_widening(old, new):
            changes.widened.append(field.name)
        elif old != new:
            reason = f"cannot change from {old.simpleString()} to {new.simpleString()}"
            changes.destructive[field.name] = reason
    return changes


def evolve_schema(table: PartitionedTable, target: StructType) -> SchemaChanges:
    """Add nullable columns and widen types. Reject the schema if any change is destructive.

    This is a metadata-only operation, so its cost is independent of table size. Existing files are
    read with the widened types and with nulls in the new columns.
    """
    changes = compare_schemas(table.read().schema, target)
    if changes.destructive:
        raise DestructiveChangeError(changes.destructive)
    table.set_schema(target)
    return changes
