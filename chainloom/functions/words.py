"""Decoding the 32-byte hex words of event logs with built-in expressions.

Every decoder takes the name of a string column holding one word and gives null unless that word
is exactly 64 hex digits. The expressions are written as SQL because they are long, and one parsed
string is far cheaper to build than dozens of column objects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, substring

WORD_DIGITS = 64

_LIMB_BASE = 2**64


def topic(position: int) -> Column:
    """Element ``position`` of a log's ``topics``, null if it has fewer."""
    return get("topics", position)


def topic_word(position: int) -> Column:
    """The word of a topic, without its ``0x``."""
    return substring(topic(position), 3, WORD_DIGITS)


def data_word(position: int) -> Column:
    """Word ``position`` of a log's ``data``, counted from 0 behind its ``0x``."""
    return substring("data", 3 + WORD_DIGITS * position, WORD_DIGITS)


def _if_valid_word(word: str, value: str) -> Column:
    is_readable = f"octet_length({word}) = {WORD_DIGITS} AND unhex({word}) IS NOT NULL"
    return expr(f"IF({is_readable}, {value}, NULL)")


def _parse_hex_digits(
    word: str, start: int, length: int, sql_type: str = "DECIMAL(20, 0)"
) -> str:
    return f"CAST(conv(substr({word}, {start}, {length}), 16, 10) AS {sql_type})"


def _from_limbs(high: str, low: str) -> str:
    return f"try_add(try_multiply({high}, {_LIMB_BASE}BD), {low})"


def address(word: str) -> Column:
    """The lower-case address in a word's last 40 digits."""
    return _if_valid_word(word, f"concat('0x', lower(substr({word}, 25)))")


def unsigned(word: str, bits: int = 128) -> Column:
    """A word's low ``bits`` bits as ``decimal(38, 0)``; null if they need more digits."""
    if bits not in range(68, 129, 4):
        raise ValueError(f"bits must be a multiple of 4 from 68 to 128, not {bits}")
    high_digits = (bits - 64) // 4
    high = _parse_hex_digits(word, 49 - high_digits, high_digits)
    return _if_valid_word(word, _from_limbs(high, _parse_hex_digits(word, 49, 16)))


def signed(word: str) -> Column:
    """A two's complement word, read from its top bit and low 128 bits, as ``decimal(38, 0)``.

    2^128 itself has 39 digits, so it is taken from the two 64-bit limbs separately. Both then
    have the sign of the result, which overflows only if the true value does.
    """
    is_negative = f"{word} >= '8'"
    high = (
        f"{_parse_hex_digits(word, 33, 16)} - IF({is_negative}, {_LIMB_BASE - 1}BD, 0)"
    )
    low = f"{_parse_hex_digits(word, 49, 16)} - IF({is_negative}, {_LIMB_BASE}BD, 0)"
    return _if_valid_word(word, _from_limbs(high, low))


def squared_q96(word: str) -> Column:
    """The price held as a Q64.96 square root: ``(word / 2^96)^2`` as a double."""
    limbs = (
        f"{_parse_hex_digits(word, 1 + 16 * limb, 16, 'DOUBLE')} * pow(2, {96 - 64 * limb})"
        for limb in range(4)
    )
    return _if_valid_word(word, f"pow({' + '.join(limbs)}, 2)")
