"""Byte-pair encoding (BPE) and decoding of documents, using a compiled automaton instead of iterative merging."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from pitboss.llm.batches import (
    MEGABYTE,
    bounded_slices,
    map_batches,
    map_slices,
    sanitize_text,
)
from pitboss.llm.bpe_automaton import Merge, TokenAutomaton
from pitboss.llm.tokens import (
    ENCODING_BYTES,
    RunCache,
    byte_alphabet,
    pack_ids,
    parsed_tokenizer,
    read_definition,
    unpack_ids,
)

# All byte-level symbols are below this code point, so adding it as an offset marks a symbol as end-of-word.
_WORD_END = 0x200


def _splits_runs_independently(tokenizer: Tokenizer) -> bool:
    """Check that pre-tokenizing a sample text run by run matches pre-tokenizing it whole.

    Adding a prefix space or stripping whitespace would break this property.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    sample_runs = ["It's", " one", ".", "\nTwo", "  three", ",four"]
    return pre_tokenize("".join(sample_runs)) == [
        word for run in sample_runs for word in pre_tokenize(run)
    ]


class BpeCodec:
    """A byte-level BPE encoder and decoder loaded from a ``tokenizers`` JSON file.

    The ``tokenizers`` library is used only for normalization and pre-tokenization. Words must end at spaces
    and may have an end-of-word suffix. Unsupported models raise ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        definition = read_definition(path)
        model = definition["model"]
        alphabet = byte_alphabet()
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        decoder_type = (definition["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or decoder_type not in (None, "ByteLevel")
            or not definition["pre_tokenizer"]
            or not all(
                symbol in vocabulary and symbol + suffix in vocabulary
                for symbol in alphabet
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        self._word_end = _WORD_END if suffix else 0
        symbol_ids = {symbol: vocabulary[symbol] for symbol in alphabet}
        symbol_ids |= {
            self._with_end(symbol): vocabulary[symbol + suffix] for symbol in alphabet
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            Merge(vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = TokenAutomaton(symbol_ids, merges)

        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = json.dumps(definition | empty_model_config)
        self._memo = RunCache()
        if not _splits_runs_independently(parsed_tokenizer(self._splitter)):
            raise ValueError(f"how {path} splits a word depends on the text around it")
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        to_bytes = (
            (lambda token: bytes(map(alphabet.get, token)))
            if decoder_type
            else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocabulary.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._labels = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)], pa.large_binary()
        )
        self._between_labels = pa.scalar(
            b"" if decoder_type else b" ", pa.large_binary()
        )

    def _with_end(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._word_end)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._memo.encode(texts, self._encode_runs)

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        tokenizer = parsed_tokenizer(self._splitter)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        ids, offsets = [], [0]
        for run in runs.to_pylist():
            for segment in self._added_pattern.split(run):
                if segment in self._added:
                    ids.append(self._added[segment])
                else:
                    for word, _ in pre_tokenize(normalize(segment)):
                        ids += self.automaton.encode(self._with_end(word))
            offsets.append(len(ids))
        return pack_ids(np.array(ids), np.array(offsets))

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of packed token ids to text, skipping out-of-vocabulary ids."""
        ids, offsets = unpack_ids(packed_ids)
        tokens = self._labels.take(np.minimum(ids, len(self._labels) - 1))
        oov_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        rows = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(oov_indices, offsets), tokens.drop_null()
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(rows, self._between_labels).to_pylist()
        ]


def encode_documents(
    docs_df: DataFrame,
    codec: BpeCodec,
    *,
    and_decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document in full, without a shuffle, returning ``doc_id``, ``n_tokens`` and packed ``ids``.

    ``and_decode`` adds a ``decoded`` column in the same pass, for inspecting the round trip. Null text is treated as
    empty and yields no tokens. Each input row produces one output row, even if its id is duplicated or null, so empty
    input yields no rows. Other columns are ignored.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_batches(batches):
        for batch in batches:
            for rows in (
                batch[text_slice]
                for text_slice in bounded_slices(batch["text"], ENCODING_BYTES)
            ):
                ids = broadcast_codec.value.encode(rows["text"])
                for row_slice in bounded_slices(ids, MEGABYTE):
                    n_tokens = np.diff(unpack_ids(ids[row_slice])[1])
                    decoded = (
                        {"decoded": broadcast_codec.value.decode(ids[row_slice])}
                        if and_decode
                        else {}
                    )
                    yield {
                        "doc_id": rows["doc_id"][row_slice],
                        "n_tokens": n_tokens,
                        "ids": ids[row_slice],
                        **decoded,
                    }

    input_df = docs_df.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return map_batches(
        input_df,
        encode_batches,
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * and_decode,
    )


def decode_documents(
    encoded_df: DataFrame,
    codec: BpeCodec,
    *,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode packed token ids, returning ``doc_id`` and ``decoded``. Null token ids decode to an empty string."""

    def decode_batch(codec: BpeCodec, batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}

    input_df = encoded_df.select(
        col(id_col).cast("long").alias("doc_id"),
        coalesce(ids_col, lit(b"")).alias("ids"),
    )
    return map_slices(
        input_df, codec, decode_batch, "doc_id long, decoded string", sized_by="ids"
    )
