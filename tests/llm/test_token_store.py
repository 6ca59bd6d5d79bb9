"""Round-trip tests for Elias-Fano boundary encoding, the token encoder and the token store."""

import os
from collections import Counter
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainloom.llm.elias_fano import EliasFano
from chainloom.llm.encoding import PieceEncoder, encoder_for
from chainloom.llm.queries import TOKENIZER_FILE, token_files
from chainloom.llm.token_store import PartReader, read_token_store, write_token_store
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 1200), st.sampled_from([0, 7, 10**6, 2**64 - 1]), st.integers(0, 99)
)
def test_elias_fano_round_trips_any_range_of_sorted_values(count, max_value, seed):
    rng = Random(seed)
    values = sorted(rng.randint(0, max_value) for _ in range(count))
    encoded, trailing_bytes = EliasFano.read(
        memoryview(bytes(EliasFano.of(np.array(values, "u8"))) + b"rest")
    )
    start, stop = sorted(rng.sample(range(count + 1), 2))
    assert trailing_bytes == b"rest"
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_encoded_boundaries_use_near_minimal_space():
    bounds = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(bytes(EliasFano.of(bounds))) / len(bounds) < 2.2 + np.log2(1000)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(tokenizer_file, monkeypatch, name):
    monkeypatch.setattr("chainloom.llm.encoding.REMEMBERED_BYTES", 100_000)
    monkeypatch.setattr("chainloom.llm.encoding._SLOT_BITS", 10)
    tokenizer_path = Path(tokenizer_file).with_name(name)
    rng = Random(3)
    encoder = encoder_for(tokenizer_path.read_text("utf-8"))
    assert isinstance(encoder, PieceEncoder) == (name == TOKENIZER_FILE)
    fragments = [*"    \n\n\r\t\x1c \u0085 　“'é日🙂.,<1", "the", "'s", "ll", "42"]
    for special_tokens in [[]] * 9 + [["<|endoftext|>"]]:
        texts = [
            "".join(rng.choices(fragments + special_tokens, k=n % 25))
            for n in range(500)
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == get_reference_token_ids(tokenizer_path, texts)
    assert encoder.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_token_files_query_matches_reference_token_ids(
    cluster_like, tmp_path, tokenizer_file, rows
):
    documents(cluster_like, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = token_files(cluster_like, str(tmp_path)).orderBy("start").collect()
    expected_ids = [
        [*token_ids, 0]
        for token_ids in get_reference_token_ids(
            tokenizer_file, [text or "" for _, text, _ in rows]
        )
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter(
        (row[0], len(token_ids), crc32(np.array(token_ids, "<u4")))
        for row, token_ids in zip(rows, expected_ids)
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    expected_offsets = np.cumsum([0] + [row.n_tokens for row in actual])[:-1]
    assert [row.start for row in actual] == expected_offsets.tolist()


def test_part_files_roll_over_and_support_random_access(
    spark, tmp_path, tokenizer_file
):
    rng, store_dir = Random(4), tmp_path / "a store"
    texts = [generate_text(rng, 1000, vocabulary=50) for _ in range(700)]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs_df = documents(session, make_document_rows(texts))
    write_token_store(
        docs_df, str(store_dir), tokenizer_file, end_id=70_000, part_tokens=1000
    )
    first_part, _ = sorted(store_dir.glob("*.ids"))
    # Simulate an incomplete part file left by a lost executor.
    (store_dir / "part-00000-000-lost.ids").write_bytes(b"unfinished")

    expected = [
        [*ids, 70_000] for ids in get_reference_token_ids(tokenizer_file, texts)
    ]
    actual = read_token_store(spark, str(store_dir)).toArrow().sort_by("start")
    assert actual["ids"].to_pylist() == expected
    ids, bounds = PartReader(first_part.with_suffix("").as_uri()).documents(300, 301)
    assert (
        ids.tolist()
        == np.fromfile(first_part, "<u4")[slice(*bounds)].tolist()
        == expected[300]
    )
