"""Batch tokenization using vocabulary files from the ``tokenizers`` library.

Token ids are packed into one binary value per text as little-endian uint32, the format that training code memory-maps.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitboss.llm.batches import MEGABYTE, bounded_slices
from pitboss.llm.ragged import to_binary_array, to_flat_bytes, lengths_to_offsets

TOKEN_ID = np.dtype("<u4")

# Bytes of text to encode per batch. Encoding needs about ten times as much memory.
ENCODING_BYTES = 4 * MEGABYTE

_MEMO_BYTES = 32 * MEGABYTE
_RUNS_PER_STRING = 128

_IS_LETTER, _IS_BREAK, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_letters, " \n", '!"#$%&)*,.:;?')
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    return to_binary_array(
        ids.astype(TOKEN_ID, copy=False), offsets * TOKEN_ID.itemsize
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flat token ids and offsets. The inverse of ``pack_ids``."""
    data, offsets = to_flat_bytes(packed)
    if (offsets % TOKEN_ID.itemsize).any():
        raise ValueError(f"token ids take {TOKEN_ID.itemsize} bytes each")
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize


def byte_alphabet() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible Latin-1 maps to itself; other bytes use symbols in order from U+0100."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }


@lru_cache(maxsize=2)
def parsed_tokenizer(definition: str) -> Tokenizer:
    """Build a ``Tokenizer`` from a JSON definition. Parallelism is off by default, since it runs in a Spark task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def read_definition(path: str) -> dict:
    """Load a tokenizer's JSON definition, disabling truncation, padding and the post-processor's special tokens."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    for token in definition["added_tokens"]:
        spans_runs = _find_run_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        if spans_runs or any(
            token[option] for option in ("lstrip", "rstrip", "single_word")
        ):
            raise ValueError(
                f"the added token {token['content']!r} spans words or depends on what surrounds it"
            )
    return definition | {"truncation": None, "padding": None, "post_processor": None}


def _find_run_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets that no token can span.

    A boundary occurs where a space or newline follows a visible character, or where punctuation follows a letter.
    """
    positions = np.flatnonzero(data[1:] < ord("@")) + 1
    current = data[positions]
    prev = data[positions - 1]
    prev2 = data[np.maximum(positions - 2, 0)]
    is_visible = ((prev > 0x20) & (prev < 0x7F)) | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (is_visible & _IS_BREAK[current]) | (
        _IS_LETTER[prev] & _IS_PUNCTUATION[current]
    )
    return is_boundary


class RunCache:
    """Splits texts into roughly word-sized runs and caches the token ids of recent runs to avoid re-encoding them."""

    def __init__(self) -> None:
        self._runs = self._ids = pa.array([], pa.large_binary())

    def encode(
        self, texts: pa.Array, encode_runs: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of each text, calling ``encode_runs`` for cache misses."""
        if self._runs.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._runs = self._ids = pa.array([], pa.large_binary())
        data, offsets = to_flat_bytes(texts)
        is_boundary = _find_run_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = (
            pc.index_in(runs.dictionary, self._runs).fill_null(-1).to_numpy().copy()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._runs) + np.arange(len(miss_indices))
        misses = runs.dictionary.take(miss_indices)
        encoded = (
            encode_runs(misses[chunk].cast(pa.large_string()))
            for chunk in bounded_slices(misses, MEGABYTE)
        )
        self._runs, self._ids = pa.concat_arrays(
            [self._runs, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        ids, run_offsets = to_flat_bytes(
            self._ids.take(cache_indices).take(runs.indices)
        )
        return to_binary_array(ids, run_offsets[np.searchsorted(boundaries, offsets)])


class ByteTokenizer:
    """A lossless byte-level tokenizer. Raises ``ValueError`` if the definition alters the text or does not split it."""

    def __init__(self, definition: dict) -> None:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        has_affixes = model.get("end_of_word_suffix") or model.get(
            "continuing_subword_prefix"
        )
        if (
            definition["normalizer"]
            or has_affixes
            or any(pre_tokenizer.get(key) != value for key, value in required.items())
        ):
            raise ValueError("this is not a plain byte-level tokenizer")
        alphabet = byte_alphabet()
        added_tokens = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        id_to_bytes = added_tokens | {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in model["vocab"].items()
            if token_id not in added_tokens
        }
        self.size = max(id_to_bytes) + 1
        self.special_strings = tuple(
            token["content"] for token in definition["added_tokens"]
        )
        self._labels = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.large_binary(),
        )
        self._token_bytes = pc.binary_length(self._labels).to_numpy()
        self._definition = json.dumps(definition)
        self._memo = RunCache()

    @classmethod
    def from_file(cls, path: str) -> ByteTokenizer:
        return cls(read_definition(path))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Special tokens in the text are recognized, but none are added."""
        return self._memo.encode(texts, self._encode_runs)

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        """Concatenate runs where no token can span the boundary, encode them, then split the ids by byte offset."""
        data, offsets = to_flat_bytes(runs)
        split_mask = ~_find_run_boundaries(data)[offsets]
        split_mask[::_RUNS_PER_STRING] = True
        strings = (
            to_binary_array(data, offsets[split_mask])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = parsed_tokenizer(self._definition).encode_batch_fast(
            strings, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        return pack_ids(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def decode(self, packed: pa.Array) -> list[str]:
        """Decode each row of packed token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = unpack_ids(packed)
        data, token_offsets = to_flat_bytes(self._labels.take(ids))
        return [
            text.decode(errors="replace")
            for text in to_binary_array(data, token_offsets[offsets]).to_pylist()
        ]
