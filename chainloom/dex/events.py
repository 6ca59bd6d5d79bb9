"""Decode raw logs into typed event tables using declarative layouts.

A layout specifies an event's topic 0 and the ordered fields in its remaining topics and data words.
``layouts.json`` defines the layouts for the pool and pair contracts; decoding another event needs
only a new entry, with no code change.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lower, when

from chainloom.functions import words
from chainloom.functions.chain import LOG_KEY, is_live
from chainloom.session import map_concurrently
from chainloom.sources.scratch import materialize
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DAY_COLUMN

DECODERS = {
    "address": words.address,
    "uint": words.unsigned,
    "int": words.signed,
    "price": words.squared_q96,
}

# Maps each value column of the unpivoted view to its SQL type and the field kinds it holds.
VALUE_COLUMNS = {
    "address_value": ("STRING", {"address"}),
    "number_value": ("DECIMAL(38, 0)", {"uint", "int"}),
    "price_value": ("DOUBLE", {"price"}),
}

LOG_COLUMNS = [*LOG_KEY, "block_number", "block_timestamp"]
RESERVED_NAMES = {*LOG_COLUMNS, "emitter", "event_name", DAY_COLUMN}


@dataclass(frozen=True)
class EventLayout:
    """The field layout of an event log. ``topics`` and ``data`` map field names to their kinds."""

    name: str
    topic0: str
    topics: Mapping[str, str]
    data: Mapping[str, str]

    def __post_init__(self) -> None:
        for field, kind in self.fields.items():
            if (
                not field.isidentifier()
                or field in RESERVED_NAMES
                or kind not in DECODERS
            ):
                raise ValueError(
                    f"{self.name}: cannot decode field {field!r} of kind {kind!r}"
                )

    @property
    def fields(self) -> dict[str, str]:
        """All topic and data field names, mapped to their kinds."""
        return {**self.topics, **self.data}

    @property
    def table_name(self) -> str:
        """The event's name in snake case."""
        return re.sub(r"(?<=.)([A-Z])", r"_\1", self.name).lower()

    def matches(self) -> Column:
        """Return a predicate that matches raw logs of this event."""
        return words.topic(0) == self.topic0

    def word(self, field: str) -> Column:
        """Return the topic or data word of a raw log that contains ``field``."""
        if field in self.topics:
            return words.topic_word(1 + list(self.topics).index(field))
        return words.data_word(list(self.data).index(field))


def parse_layouts(json_text: str) -> dict[str, EventLayout]:
    """Parse JSON in the ``layouts.json`` format into layouts keyed by event name."""
    return {
        name: EventLayout(name, **layout)
        for name, layout in json.loads(json_text).items()
    }


LAYOUTS = parse_layouts(
    resources.files(__package__).joinpath("layouts.json").read_text()
)


def filter_event_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Return the non-removed raw logs that match any of ``layouts``."""
    return logs.filter(
        is_live() & words.topic(0).isin([layout.topic0 for layout in layouts])
    )


def _collect_field_kinds(layouts: Sequence[EventLayout]) -> dict[str, str]:
    field_kinds: dict[str, str] = {}
    for layout in layouts:
        for field, kind in layout.fields.items():
            if field_kinds.setdefault(field, kind) != kind:
                raise ValueError(f"the layouts disagree on the kind of field {field!r}")
    return field_kinds


def _get_field_word(field: str, layouts: Sequence[EventLayout]) -> Column:
    """Return the word that contains ``field``, using the layout for each row's ``event_name``."""
    event = col("event_name")
    field_layouts = [layout for layout in layouts if field in layout.fields]
    return coalesce(
        *(when(event == layout.name, layout.word(field)) for layout in field_layouts)
    )


def decode_events(logs: DataFrame, *layouts: EventLayout) -> DataFrame:
    """Deduplicate and decode the non-removed logs that match ``layouts`` in a single scan.

    The result has ``LOG_COLUMNS``, ``emitter``, ``event_name`` and one typed column per field. A
    field is null if its word is missing or can't be decoded, or if the row's event lacks the field.
    """
    field_kinds = _collect_field_kinds(layouts)
    event_name = coalesce(*(when(layout.matches(), layout.name) for layout in layouts))
    raw_events = (
        filter_event_logs(logs, layouts)
        .withColumns({"emitter": lower("address"), "event_name": event_name})
        .select(
            *LOG_COLUMNS,
            "emitter",
            "event_name",
            *(_get_field_word(field, layouts).alias(field) for field in field_kinds),
        )
    )
    decoded_columns = {
        field: DECODERS[kind](f"`{field}`") for field, kind in field_kinds.items()
    }
    return raw_events.dropDuplicates(LOG_KEY).withColumns(decoded_columns)


def write_event_tables(
    logs: DataFrame, layouts: Sequence[EventLayout], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite one typed, date-partitioned table per event under ``output_dir``.

    Returns the tables keyed by event name. The raw logs are the largest table, so they are scanned
    only once regardless of the number of events.
    """
    spark = logs.sparkSession
    event_logs = filter_event_logs(logs, layouts).withColumn("topic0", words.topic(0))
    # Sort by topic0 so that each event's read can skip the pages of other events.
    sorted_logs = materialize(
        event_logs.select(
            "topic0", *LOG_COLUMNS, "address", "topics", "data", "removed"
        )
        .hint("rebalance")
        .sortWithinPartitions("topic0")
    )

    def write_table(layout: EventLayout) -> tuple[str, DataFrame]:
        table = DatePartitionedTable(
            spark, f"{output_dir}/{layout.table_name}", cluster_by=["emitter"]
        )
        table.replace(
            decode_events(sorted_logs.filter(col("topic0") == layout.topic0), layout)
        )
        return layout.name, table.read()

    return dict(map_concurrently(spark, write_table, layouts))


def unpivot_event_fields(
    events: Mapping[str, DataFrame], layouts: Sequence[EventLayout]
) -> DataFrame:
    """Unpivot the typed event tables into a single table with one row per log and field."""

    def build_field_struct(field: str, kind: str) -> str:
        values = (
            f"'{column}', CAST({f'`{field}`' if kind in kinds else 'NULL'} AS {sql_type})"
            for column, (sql_type, kinds) in VALUE_COLUMNS.items()
        )
        return f"named_struct('field_name', '{field}', {', '.join(values)})"

    def unpivot(layout: EventLayout) -> DataFrame:
        structs = ", ".join(
            build_field_struct(field, kind) for field, kind in layout.fields.items()
        )
        return events[layout.name].selectExpr(
            *LOG_COLUMNS, "emitter", "event_name", f"inline(array({structs}))"
        )

    return reduce(DataFrame.unionByName, map(unpivot, layouts)).select(
        *LOG_KEY,
        "field_name",
        "event_name",
        "block_number",
        "block_timestamp",
        "emitter",
        *VALUE_COLUMNS,
    )
