"""As-of join: match each row to the latest applicable row of another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from chainloom.operators.ordered import OrderedRows, latest


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    order_col: str,
    tiebreak_cols: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Add to each left row the value columns of the latest right row at or before it.

    ``right`` must be unique on ``join_keys`` and ``order_col``. With ``strict``, only strictly
    earlier rows match. Unmatched rows get nulls. Both sides are unioned and sorted, and the right
    values are forward-filled, so the work is linear and no row pairs are generated.
    ``tiebreak_cols`` names left columns that let many rows with the same key and ``order_col``
    value be split across tasks.
    """
    value_cols = [
        column for column in right.columns if column not in (*join_keys, order_col)
    ]
    tagged_right = right.select(
        *join_keys,
        order_col,
        lit(1 if strict else -1).alias("_side"),
        struct(*value_cols).alias("_offer")
    )
    combined = left.withColumn("_side", lit(0)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    ordered = OrderedRows.of(combined, join_keys, [order_col, "_side", *tiebreak_cols])
    matched = ordered.measure(_match=latest("_offer")).rows
    return matched.filter(col("_side") == 0).select(*left.columns, "_match.*")
