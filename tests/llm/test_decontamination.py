"""Tests for greedy string tiling against a brute-force reference, and for detecting injected benchmark items."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from chainloom.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

tokens = st.lists(st.integers(0, 2), max_size=25)


def find_reference_tiles(pattern, text, min_match):
    pattern = [*pattern, "end"]
    text = [*text, "stop"]
    tiles = []
    while True:
        longest_match = 0, 0, 0
        for pattern_start, text_start in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[pattern_start + length] == text[text_start + length]:
                length += 1
            longest_match = max(
                longest_match,
                (pattern_start, text_start, length),
                key=lambda tile: tile[2],
            )
        pattern_start, text_start, length = longest_match
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = ["end"] * length
        text[text_start : text_start + length] = ["stop"] * length
        tiles.append(longest_match)


@settings(deadline=None, database=None, max_examples=300)
@given(tokens, tokens, st.integers(1, 4))
def test_tiling_matches_brute_force_reference(pattern, text, min_match):
    actual = greedy_string_tiling(
        np.array(pattern, "u8"), np.array(text, "u8"), min_match
    )
    assert actual == find_reference_tiles(pattern, text, min_match)


def span(start, stop):
    return " ".join(f"straße{n}" for n in range(start, stop))


@pytest.fixture(scope="module")
def benchmark(spark):
    # Synthetic benchmark items.
    items = [(1, span(0, 40)), (1, span(0, 40)), (2, "what is the tallest known tree")]
    items += [(3, "w1 w2"), (4, None), (5, ""), (None, span(100, 120))]
    items += [(6, span(200, 220)), (7, span(200, 220))]
    return with_conflicting_columns(
        make_df(spark, "item_id BIGINT, text STRING", items)
    )


@pytest.fixture(scope="module")
def planted():
    """Map each text to its expected (matched item count, best-matching item ID, coverage)."""
    rng = Random(6)

    def pad_with_filler(*passages):
        return " ".join(f"{generate_text(rng, 30)} {passage}" for passage in passages)

    return {
        span(0, 40): (1, 1, 1.0),
        pad_with_filler("“" + span(0, 40).upper().replace(" ", ",\n") + "”"): (
            1,
            1,
            1.0,
        ),
        pad_with_filler(span(30, 40), span(0, 12), span(12, 30)): (1, 1, 1.0),
        pad_with_filler(*(span(start, start + 4) for start in range(0, 40, 8))): (
            1,
            1,
            0.5,
        ),
        pad_with_filler(span(0, 19)): (0, None, 0.0),
        pad_with_filler(span(0, 12), span(0, 12), span(4, 16)): (0, None, 0.0),
        pad_with_filler(*(span(start, start + 3) for start in range(0, 39, 3))): (
            0,
            None,
            0.0,
        ),
        pad_with_filler("What is the tallest known tree?", span(0, 30)): (2, 2, 1.0),
        pad_with_filler("what is the tallest"): (0, None, 0.0),
        "known tree w1 w2": (0, None, 0.0),
        pad_with_filler(span(100, 120)): (1, None, 1.0),
        f"{generate_text(rng, 200_000)} {span(200, 220)}": (2, 6, 1.0),
    }


def test_flags_full_and_reordered_items_but_not_short_fragments(
    spark, benchmark, planted
):
    rows = make_document_rows(list(planted)) + make_edge_case_rows()
    expected = [*planted.values(), *[(0, None, 0.0)] * len(make_edge_case_rows())]
    rows, expected = (
        rows + [rows[0], (None, span(0, 40), None)],
        expected + [expected[0]] * 2,
    )
    docs_df = documents(spark, rows)
    assert to_multiset(flag_contaminated(docs_df, benchmark)) == Counter(
        (row[0], result[0] > 0, *result) for row, result in zip(rows, expected)
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.schema == docs_df.schema
    assert to_multiset(clean_df, "doc_id", "text", "source") == Counter(
        row for row, result in zip(rows, expected) if not result[0]
    )


def test_flags_long_contiguous_match_despite_low_coverage(spark):
    items_df = make_df(spark, "item_id BIGINT, text STRING", [(1, span(0, 1000))])
    texts = [span(300, 350), span(300, 349), f"{span(0, 40)} and {span(500, 540)}"]
    flagged_df = flag_contaminated(
        documents(spark, make_document_rows(texts)), items_df
    )
    assert to_multiset(flagged_df.filter("contaminated"), "doc_id", "coverage") == {
        (0, 0.05): 1
    }


def test_overlaps_are_independent_of_benchmark_block_size(spark, benchmark, planted):
    docs_df = documents(spark, make_document_rows(list(planted)))
    multi_block_df = find_benchmark_overlaps(docs_df, benchmark, block_bytes=400)
    assert to_multiset(multi_block_df) == to_multiset(
        find_benchmark_overlaps(docs_df, benchmark)
    )


def test_empty_tables(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
    for items_df in (benchmark.limit(0), benchmark.filter("item_id IN (4, 5)")):
        assert drop_contaminated(
            documents(spark, make_edge_case_rows()), items_df
        ).count() == len(make_edge_case_rows())
