"""Tests for repeated substring removal against a brute-force sliding-window reference."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import bwt, repeats
from chainloom.llm.batches import flatten
from chainloom.llm.repeats import remove_repeats
from tests.llm.brute_force import find_repeats_by_all_windows
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("\x00ab", max_size=20), min_size=1, max_size=6), st.integers(1, 12)
)
def test_suffix_array_and_bounded_lcp_match_brute_force(texts, limit):
    symbols = bwt.concatenate(*flatten(pa.array(texts)))
    symbol_list = symbols.tolist()
    suffix_array = bwt.build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(symbol_list)), key=lambda start: symbol_list[start:]
    )
    suffixes = [
        symbol_list[start : symbol_list.index(bwt.END, start)] for start in suffix_array
    ]
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    assert bwt.compute_bounded_lcp(symbols, suffix_array, limit).tolist() == [
        0,
        *expected,
        0,
    ]


def assert_matches_brute_force(spark, rows, length):
    actual = remove_repeats(documents(spark, rows), length).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == Counter(find_repeats_by_all_windows(rows, length))


def test_shared_passages_duplicates_and_periodic_text_at_production_length(spark):
    rng = Random(7)
    passage = generate_text(rng, 300)
    other_passage = generate_text(rng, 300)
    pattern = generate_text(rng, 12)
    long_text = make_edge_case_rows()[-2][1]
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"({passage[500:899]})",
        passage[500:899],
    ]
    texts += [
        other_passage[:200],
        other_passage[200:400],
        other_passage[:400],
        "é" * 200,
        "ü" * 201,
    ]
    texts += ["y" * 400, "z" * 401]
    texts += [
        (pattern * 9)[: 400 + len(pattern)],
        f"{other_passage[600:1100]} again {other_passage[600:1100]}",
    ]
    texts += [
        long_text[130_800:131_400],
        "è" + other_passage[1200:1599],
        "Ĩ" + other_passage[1200:1599],
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts) + make_edge_case_rows(), 400
    )


def test_refining_skewed_anchors_does_not_change_result(cluster_like, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_ANCHOR_BYTES", 60)
    monkeypatch.setattr(repeats, "REFINEMENT", 3)
    rng = Random(8)

    def generate_noise(length_limit):
        return "".join(rng.choices("ab", k=rng.randrange(length_limit)))

    passage = "a passage that many share"
    texts = [
        generate_noise(30) + passage[: rng.randrange(26)] + generate_noise(30)
        for _ in range(300)
    ]
    assert_matches_brute_force(cluster_like, make_document_rows(texts + texts[:3]), 16)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)
