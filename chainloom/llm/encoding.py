"""Encode texts as token ids using a Hugging Face ``tokenizers`` definition."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chainloom.llm.batches import to_binary_array, flatten
from chainloom.llm.words import span_hashes

REMEMBERED_BYTES = 40 << 20
PIECES_PER_CALL = 64

_SLOT_BITS = 22

# Possible leading bytes of a Unicode whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Encodes whole texts with any tokenizer, without adding special tokens or truncating."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets into them."""
        return self._call(texts.to_pylist())

    def _call(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class PieceEncoder(Encoder):
    """A caching encoder for byte-level BPE that produces the same ids as :class:`Encoder`.

    The byte-level split pattern always starts a new token at a space or line feed directly before
    a visible character, and at a period or comma that follows a letter. Texts are split into
    pieces at these boundaries, and the pieces' ids are cached, up to ``REMEMBERED_BYTES``.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Reset the cache to a single empty piece, with every hash table slot pointing to it."""
        self._pieces = self._ids = pa.array([b""], pa.large_binary())
        self._entry_in = np.zeros(1 << _SLOT_BITS, np.int32)

    @staticmethod
    def suits(spec: dict) -> bool:
        """Check that the tokenizer splits at the expected boundaries and preserves every byte."""
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "unk_token",
        )
        return (
            spec["normalizer"] is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(map(model.get, unsupported_options))
            and sum(len(token) == 1 for token in model["vocab"]) >= 256
            and all(
                all("!" <= char <= "~" for char in token["content"])
                and not (token["lstrip"] or token["rstrip"])
                for token in spec["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets into them."""
        # Bypass the cache if an added token occurs: whitespace before it splits as at end of text.
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if pc.any(
                pc.match_substring_regex(texts, re.escape(token.content))
            ).as_py():
                return super().encode(texts)
        data, text_bounds = flatten(texts)
        space_offsets = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = ~_MAY_BEGIN_SPACE[data[space_offsets + 1]]
        is_boundary[text_bounds - 1] = False
        punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation_offsets] = _IS_LETTER[data[punctuation_offsets - 1]]
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        ids, piece_bounds = flatten(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_bounds[np.searchsorted(split_offsets, text_bounds)] // 4,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, bounds = flatten(pieces)
        slots = span_hashes(data, bounds[:-1], bounds[1:]) >> 64 - _SLOT_BITS
        entries = self._entry_in[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))
        uncached, entries[misses] = pieces.take(misses), len(self._ids) + np.arange(
            len(misses)
        )
        self._pieces, self._ids = (
            pa.concat_arrays(parts, pa.system_memory_pool())
            for parts in (
                [self._pieces, uncached],
                [self._ids, self._encode_pieces(uncached)],
            )
        )
        self._entry_in[slots[misses]] = entries[misses]
        return self._ids.take(entries)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in concatenated chunks, then split the ids per piece by token length."""
        data, bounds = flatten(pieces)
        starts = bounds[:-1]
        second_bytes = data[np.minimum(starts + 1, bounds[1:] - 1)]
        can_append = (
            np.isin(data[starts], [0x20, 0x0A]) & ~_MAY_BEGIN_SPACE[second_bytes]
        )
        can_append[::PIECES_PER_CALL] = False
        chunks = to_binary_array(data, bounds[np.r_[~can_append, True]]).cast(
            pa.large_string()
        )
        ids, _ = self._call(chunks.to_pylist())
        id_bounds = np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, "right")
        return to_binary_array(ids, 4 * id_bounds)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across a worker's tasks."""
    return (PieceEncoder if PieceEncoder.suits(json.loads(definition)) else Encoder)(
        definition
    )
