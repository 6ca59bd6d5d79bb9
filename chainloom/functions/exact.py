"""Exact sums of 38-digit integers.

Raw token amounts use the full precision of ``decimal(38, 0)``, so depending on row order, a partial
sum can overflow even when the final total fits. A *wide* integer avoids this. It is a
``struct<high: bigint, low: decimal(38, 0)>`` representing ``high * 10^27 + low``, whose two limbs
are summed separately. This supports 10^11 rows per sum and totals of up to 45 digits.

Arguments are column names or SQL expressions. Note that Spark's ``abs`` and unary minus round
decimals to 34 digits; use ``0 - amount`` to negate an amount.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

_LIMB_DIGITS = 27
_LIMB_BASE = f"{10**_LIMB_DIGITS}BD"


def _split_limbs(value: str) -> tuple[str, str]:
    """Split an integer into high and low limbs. Most amounts are small and skip the slow division."""
    fits_low_limb = f"{value} > -{_LIMB_BASE} AND {value} < {_LIMB_BASE}"
    return (
        f"IF({fits_low_limb}, 0L, ({value}) DIV {_LIMB_BASE})",
        f"CAST(IF({fits_low_limb}, {value}, ({value}) % {_LIMB_BASE}) AS DECIMAL(38, 0))",
    )


def _limbs_to_wide(high: str, low: str) -> Column:
    return expr(f"named_struct('high', {high}, 'low', {low})")


def _limbs_to_decimal(high: str, low: str) -> Column:
    # Add the high limb in two halves so intermediate results overflow only if the total does.
    partial_sum = f"try_add({low}, try_multiply({high} DIV 2, {_LIMB_BASE}))"
    total = f"try_add({partial_sum}, try_multiply({high} - {high} DIV 2, {_LIMB_BASE}))"
    return expr(f"IF({high} = 0, {low}, {total})")


def exact_sum(value: str) -> Column:
    """Aggregate: the sum as ``decimal(38, 0)``; null without values or beyond 38 digits."""
    return _limbs_to_decimal(*(f"sum({limb})" for limb in _split_limbs(value)))


def exact_sum_or_zero(value: str) -> Column:
    """Sum a group like :func:`exact_sum`, but return 0 if there are no values."""
    return exact_sum(f"coalesce({value}, 0)")


def widen(value: str) -> Column:
    """Convert an integer to a wide integer, treating null as 0."""
    return _limbs_to_wide(*(f"coalesce({limb}, 0)" for limb in _split_limbs(value)))


def widened_sum(value: str) -> Column:
    """Sum a group of integers as a wide integer, returning 0 if there are no values."""
    return _limbs_to_wide(
        *(f"coalesce(sum({limb}), 0)" for limb in _split_limbs(value))
    )


def wide_sum(wide: str, window_spec: WindowSpec | None = None) -> Column:
    """Sum wide integers as an aggregate, or as a window function if ``window_spec`` is given."""
    limb_sums = {limb: F.sum(f"{wide}.{limb}") for limb in ("high", "low")}
    return struct(
        *(
            coalesce(total.over(window_spec) if window_spec else total, lit(0)).alias(
                limb
            )
            for limb, total in limb_sums.items()
        )
    )


def _normalize_limbs(high: str, low: str) -> Column:
    carry = f"floor({low}, -{_LIMB_DIGITS})"
    return _limbs_to_wide(
        f"{high} + bigint({carry} * 1e-{_LIMB_DIGITS}BD)", f"{low} - {carry}"
    )


def add(left: str, right: str) -> Column:
    """Add two wide integers, treating a null ``right`` as 0.

    The result is normalized to ``0 <= low < 10^27`` so struct ordering matches numeric ordering.
    """
    return _normalize_limbs(
        *(f"{left}.{limb} + coalesce({right}.{limb}, 0)" for limb in ("high", "low"))
    )


def subtract(left: str, right: str) -> Column:
    """Return the difference of two wide integers, normalized as described in :func:`add`."""
    return _normalize_limbs(f"{left}.high - {right}.high", f"{left}.low - {right}.low")


def narrow(wide: str) -> Column:
    """A wide integer as ``decimal(38, 0)``, null beyond 38 digits."""
    return _limbs_to_decimal(f"{wide}.high", f"{wide}.low")


def to_double(wide: str) -> Column:
    """Convert a wide integer of any magnitude to a double."""
    exact_value = f"try_add({wide}.low, try_multiply({wide}.high, {_LIMB_BASE}))"
    return expr(
        f"coalesce(double({exact_value}), {wide}.high * 1e{_LIMB_DIGITS} + {wide}.low)"
    )


def is_zero(wide: str) -> Column:
    """Check whether a wide integer is exactly 0."""
    return expr(f"try_multiply(-{wide}.high, {_LIMB_BASE}) <=> {wide}.low")
