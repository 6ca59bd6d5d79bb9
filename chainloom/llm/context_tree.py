"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) using aggregations and joins.

Each byte is modelled as eight binary decisions. Each decision has a separate tree for every value
of the preceding bits, and that tree branches on the preceding bytes. A node counts the zeros and
ones seen in its context and applies the Krichevsky-Trofimov (KT) estimator. Its weighted
probability is the mean of that estimate and the product of its children's weighted probabilities,
which gives a mixture over all prunings of the tree.

These probabilities depend only on the counts, not on observation order, so the tree is built level
by level from n-gram counts. A node has at most 256 children, so no step can have hot keys.

A ``gram`` encodes the context bytes, oldest first, followed by the predicted byte, as one base-256
integer. A ``node`` encodes the same context bytes, followed by a 1 bit and the bits decided so far.
"""

from math import log, pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chainloom.llm.frames import store
from chainloom.sources.scratch import release

MAX_DEPTH = 6

# Stirling's series is accurate to within 1e-9 for arguments at least this large.
_SHIFT = 7


def _log_gamma(x: str) -> str:
    z = f"({x} + {_SHIFT})"
    series = f"(1 / 12 - (1 / 360 - 1 / (1260 * {z} * {z})) / ({z} * {z})) / {z}"
    rising_factorial = " * ".join(f"({x} + {step})" for step in range(_SHIFT))
    return f"(({z} - 0.5D) * ln({z}) - {z} + {log(2 * pi) / 2}D + {series} - ln({rising_factorial}))"


_LOG_ESTIMATE = (
    f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')}"
    f" - {_log_gamma('zeros + ones + 1D')} - {log(pi)}D"
)


def _explode_bit_decisions(grams_df: DataFrame) -> DataFrame:
    """Explode each gram into eight rows with each bit's leaf ``node`` and value (``is_one``)."""
    return grams_df.selectExpr(
        "*", "explode(array(0, 1, 2, 3, 4, 5, 6, 7)) AS bit"
    ).selectExpr(
        *grams_df.columns,
        "gram - gram % 256 + shiftright(256 + gram % 256, bit + 1) AS node",
        "getbit(gram, bit) = 1 AS is_one",
    )


def _compute_node_weights(children_df: DataFrame, depth: int) -> DataFrame:
    """Aggregate child nodes into their parents at ``depth``.

    ``stop`` is the posterior weight of a node's own KT estimate.
    """
    return (
        children_df.groupBy((col("node") % 256 ** (depth + 1)).alias("node"))
        .agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted")))
        .selectExpr(
            "node", "zeros", "ones", "log_weighted AS split", f"{_LOG_ESTIMATE} AS own"
        )
        .selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS log_weighted",
            "1 / (1 + exp(split - own)) AS stop",
        )
    )


def compute_gram_log_probabilities(grams_df: DataFrame, depth: int) -> DataFrame:
    """Return each ``gram`` with ``log10_p``, the conditional log probability of its last byte.

    The context is the preceding ``depth`` bytes. ``grams_df`` must be materialised, with one row
    per ``gram`` and its training ``count``. Grams with a count of 0 are scored without affecting
    the model.
    """
    leaves_df = (
        _explode_bit_decisions(grams_df.select("gram", "count"))
        .groupBy("node")
        .agg(
            expr("sum(IF(is_one, 0, count)) AS zeros"),
            expr("sum(IF(is_one, count, 0)) AS ones"),
        )
        .selectExpr("*", f"{_LOG_ESTIMATE} AS log_weighted", "1D AS stop")
    )
    levels = [store(leaves_df)]
    for parent_depth in reversed(range(depth)):
        levels.insert(0, store(_compute_node_weights(levels[0], parent_depth)))

    # Top-down pass: each node adds its estimate, scaled by the weight left by its ancestors.
    mixture_df = levels[0].selectExpr(
        "node AS parent", "0D AS p0", "0D AS p1", "1D AS left"
    )
    for level_depth, level_df in enumerate(levels):
        mixture_df = (
            level_df.withColumn("parent", col("node") % 256 ** max(level_depth, 1))
            .join(mixture_df.hint("shuffle_hash"), "parent")
            .selectExpr(
                "node AS parent",
                "p0 + left * stop * (zeros + 0.5D) / (zeros + ones + 1) AS p0",
                "p1 + left * stop * (ones + 0.5D) / (zeros + ones + 1) AS p1",
                "left * (1 - stop) AS left",
            )
        )
    log_probs_df = store(
        _explode_bit_decisions(grams_df.select("gram"))
        .join(
            mixture_df.withColumnRenamed("parent", "node").hint("shuffle_hash"), "node"
        )
        .groupBy("gram")
        .agg(expr("sum(log10(IF(is_one, p1, p0))) AS log10_p"))
    )
    release(*levels)
    return log_probs_df
