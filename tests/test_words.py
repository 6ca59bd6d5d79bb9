"""Check the 256-bit hex word decoders against Python integer arithmetic."""

from random import Random

import pytest

from chainloom.functions import words
from tests.compare import to_sorted_tuples
from tests.made_up import make_df, word

BOUNDARY_VALUES = [
    0,
    1,
    2**63,
    2**64 - 1,
    2**64,
    10**33,
    10**38 - 1,
    10**38,
    2**127,
    2**128,
    2**200 + 5,
]
RANDOM_VALUES = [Random(bits).getrandbits(bits) for bits in range(1, 257, 3)]
VALUES = [
    sign * value % 2**256
    for value in BOUNDARY_VALUES + RANDOM_VALUES
    for sign in (1, -1)
]

# Synthetic invalid inputs: wrong length, non-hex characters and non-ASCII digits.
MALFORMED_WORDS = [
    None,
    "",
    "0" * 63,
    "0" * 65,
    "z" * 64,
    "0" * 63 + "\n",
    "-" + "0" * 63,
    "٣" * 32,
]


def null_on_overflow(value):
    return value if abs(value) < 10**38 else None


def decode(spark, hex_words, decoder):
    df = make_df(spark, "id INT, w STRING", list(enumerate(hex_words))).repartition(2)
    return [value for _, value in to_sorted_tuples(df.withColumn("w", decoder("w")))]


@pytest.mark.parametrize(
    ("decoder", "expected"),
    [
        (words.address, lambda v: f"0x{v % 2**160:040x}"),
        (words.unsigned, lambda v: null_on_overflow(v % 2**128)),
        (lambda w: words.unsigned(w, bits=120), lambda v: v % 2**120),
        (words.signed, lambda v: null_on_overflow(v % 2**128 - 2**128 * (v >> 255))),
        (
            words.squared_q96,
            lambda v: pytest.approx((v / 2**96) ** 2, rel=1e-14, abs=0),
        ),
    ],
    ids=["address", "unsigned", "low 120 bits", "signed", "price"],
)
def test_decoding_is_case_insensitive_and_returns_null_for_malformed_words(
    spark, decoder, expected
):
    hex_words = [word(value) for value in VALUES]
    decoded = decode(
        spark,
        hex_words + [hex_word.upper() for hex_word in hex_words] + MALFORMED_WORDS,
        decoder,
    )
    assert decoded == [expected(value) for value in VALUES] * 2 + [None] * len(
        MALFORMED_WORDS
    )


def test_rejects_unsupported_bit_widths():
    with pytest.raises(ValueError, match="bits"):
        words.unsigned("w", bits=130)
