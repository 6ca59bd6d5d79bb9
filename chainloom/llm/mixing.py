"""Mix sources to target weights using pivotal dependent rounding (Deville and Tille, 1998).

A source's target implies a fractional number of copies of each document. Rounding these
independently would give an error on the order of the square root of the source's size. Instead,
fractional mass is randomly transferred between two documents at a time, preserving their sum and
expected values, until one is rounded to a full copy or to zero. The other carries its residual up a
reduction tree, so only the last document of each source is rounded independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chainloom.llm.batches import Batches, map_batches
from chainloom.llm.frames import WORD_PATTERN, doc_id_column, store, clean_text_column
from chainloom.operators.ordered import OrderedRows, group_max, group_sum, running_sum
from chainloom.operators.placement import broadcast_if_small

# Fixed-point scale for fractional word counts, so that mass transfers are exact.
UNITS_PER_WORD = 1 << 20

_UNIT_TYPE = "STRUCT<doc_id: BIGINT, source: STRING>"
_SHARES_SCHEMA = (
    f"unit {_UNIT_TYPE}, tree BIGINT, node BIGINT, whole BIGINT, mass BIGINT"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix. Sizes are word counts."""

    weight: Column
    """Source weight, based on ``source``, ``source_size`` and ``source_rank``; null counts as 0.

    Ranks start at 1 and order source names by code point, with the null source last.
    """
    total_ratio: float = 1.0
    """Target size of the mix, as a multiple of the total size of all sources."""
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 4096
    """Approximate number of documents or residuals per node of the reduction tree."""


def _rank_sources(sources: DataFrame) -> DataFrame:
    flagged = sources.withColumn("is_unnamed", isnull("source"))
    by_name = OrderedRows.of(flagged, [], ["is_unnamed", "source"])
    return by_name.measure(source_rank=running_sum(lit(1))).rows.drop("is_unnamed")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``: its weighted share, with excess over the caps redistributed.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming that only
    the preceding ones are capped gives a candidate number of words per unit of weight for the
    rest. The largest candidate is the correct level.
    """
    weighted = sources.withColumn(
        "weight", greatest(config.weight.cast("double"), lit(0.0))
    )
    cap = when(col("weight") > 0, col("source_size") * config.max_copies).otherwise(0)
    with_cap_ratio = weighted.withColumn("cap_per_weight", try_divide(cap, "weight"))
    with_totals = OrderedRows.of(
        with_cap_ratio, [], ["cap_per_weight", "source_rank"]
    ).measure(
        all_sizes=group_sum("source_size"),
        all_weights=group_sum("weight"),
        caps_so_far=running_sum(cap),
        weights_so_far=running_sum("weight"),
    )
    remaining_words = config.total_ratio * col("all_sizes") - (col("caps_so_far") - cap)
    candidate_level = try_divide(
        remaining_words, expr("all_weights - weights_so_far + weight")
    )
    with_level = with_totals.measure(level=group_max(candidate_level)).rows
    target = least(cap.cast("double"), col("level") * col("weight"))
    return with_level.select(*sources.columns, target.alias("target"))


def _round_pair(first: dict, second: dict, random_value: float) -> None:
    """Transfer mass between two shares until one is zero or full, preserving expected values."""
    gain = min(first["whole"] - first["mass"], second["mass"])
    loss = min(first["mass"], second["whole"] - second["mass"])
    delta = gain if random_value * (gain + loss) < loss else -loss
    first["mass"] += delta
    second["mass"] -= delta


def _columns(shares: list[dict]) -> list[list]:
    return [
        [share[name] for share in shares]
        for name in ("unit", "tree", "node", "whole", "mass")
    ]


def _round_nodes(batches: Batches) -> Iterator[list]:
    """Round all but one share per tree node. Only that share is carried between batches."""
    pending = None
    for batch in batches:
        output = []
        for share in batch.to_pylist():
            if pending and (pending["tree"], pending["node"]) == (
                share["tree"],
                share["node"],
            ):
                _round_pair(pending, share, share["chance"])
                if 0 < pending["mass"] < pending["whole"]:
                    pending, share = share, pending
            if pending:
                output.append(pending)
            pending = share
        yield _columns(output)
    if pending:
        yield _columns([pending])


def _sample_extra_copies(
    shares: DataFrame, n_leaves: int, config: MixConfig
) -> DataFrame:
    """Return each ``unit`` whose fractional share is rounded up to a full copy."""
    selected, n_nodes = [], n_leaves
    while True:
        random_bits = xxhash64(lit(config.seed), lit(len(selected)), "unit")
        sorted_shares = (
            shares.withColumn("chance", shiftrightunsigned(random_bits, 11) / 2**53)
            .repartition("tree", "node")
            .sortWithinPartitions(
                "tree", "node", xxhash64("unit", lit(config.seed)), "unit"
            )
        )
        rounded = store(map_batches(sorted_shares, _round_nodes, _SHARES_SCHEMA))
        if n_nodes <= 1:
            roots = rounded.filter("2 * mass >= whole")
            return reduce(DataFrame.union, selected, roots).select("unit")
        selected.append(rounded.filter("mass = whole"))
        residuals = rounded.filter("mass > 0 AND mass < whole")
        shares = residuals.withColumn("node", expr(f"node div {config.fan_in}"))
        n_nodes = -(-n_nodes // config.fan_in)


def _sampling_unit(docs: DataFrame) -> Column:
    return struct(doc_id_column(docs), docs["source"].cast("string").alias("source"))


def _get_document_sizes(docs: DataFrame) -> DataFrame:
    size = regexp_count(clean_text_column(docs), lit(WORD_PATTERN)).cast("long")
    return docs.select(_sampling_unit(docs).alias("unit"), size.alias("size"))


def _copies(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``copies`` per ``unit``, along with its source's ``source_size`` and ``target``."""
    if config.fan_in < 2:
        raise ValueError("a reduction tree needs a fan-in of at least 2")
    units = store(sizes.groupBy("unit").agg(F.sum("size").alias("size")))
    sources = units.groupBy("unit.source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / config.fan_in).alias("n_leaves"),
    )
    targets = store(compute_source_targets(_rank_sources(sources), config))

    rates = units.join(
        broadcast_if_small(targets), expr("unit.source <=> source")
    ).withColumn("rate", expr("IF(size > 0, target / source_size, 0)"))
    shares = rates.filter("rate > floor(rate)").select(
        "unit",
        col("source_rank").alias("tree"),
        pmod(xxhash64("unit"), "n_leaves").alias("node"),
        (col("size") * UNITS_PER_WORD).alias("whole"),
        expr(f"bigint(rint((rate - floor(rate)) * size * {UNITS_PER_WORD})) AS mass"),
    )
    n_leaves = targets.agg(F.max("n_leaves")).first()[0] or 0
    extra_copies = _sample_extra_copies(shares, n_leaves, config).withColumn(
        "extra", lit(1)
    )
    return rates.join(extra_copies, "unit", "left").selectExpr(
        "unit",
        "source_size",
        "target",
        "int(floor(rate)) + coalesce(extra, 0) AS copies",
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Each source's sampled size is within half a document of its target. Results depend only on the
    rows and the seed, not on partitioning. A null source is treated as a separate source. Rows with
    the same source and id, including a null id, count as one document and get the same number of
    copies. Documents with no words, including null texts, get zero copies. Other columns are
    ignored, and empty input returns no rows.
    """
    sizes = store(_get_document_sizes(docs))
    plan = sizes.join(store(_copies(sizes, config)), "unit")
    return plan.select("unit.*", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by its :func:`plan_mix` copy count, preserving all columns."""
    counts = (
        _copies(_get_document_sizes(docs), config)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), _sampling_unit(docs).alias("unit")
    )
    with_copies = keyed_docs.join(store(counts).hint("shuffle_hash"), "unit")
    return with_copies.select(inline(array_repeat("row", "copies")))
