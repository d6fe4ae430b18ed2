"""Test the tokenization automaton against naive BPE merging, and the codec against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import random
from collections import Counter
from functools import cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitboss.llm import jobs
from pitboss.llm.bpe import BpeCodec, decode_documents, encode_documents
from pitboss.llm.bpe_automaton import Merge, TokenAutomaton
from pitboss.llm.tokens import TOKEN_ID, ByteTokenizer, read_definition, tokenizer_file
from tests.llm.samples import to_multiset, documents

SYMBOLS = {"a": 0, "b": 1}
VOCABULARIES = [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
TEXTS = st.lists(
    st.text() | st.text("aAs'é1!., \n\u00a0\u0301", max_size=30), min_size=1, max_size=5
)


@cache
def codec_and_library(name: str) -> tuple[BpeCodec, Tokenizer]:
    return BpeCodec(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))


def tokenize_with_library(
    library: Tokenizer, text: str | None
) -> tuple[int, bytes, str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, TOKEN_ID).tobytes(),
        library.decode(ids, skip_special_tokens=False),
    )


def random_merges(rng: random.Random) -> tuple[list[Merge], list[str]]:
    merges, vocab = [], list(SYMBOLS)
    for _ in range(10):
        left = rng.randrange(len(vocab))
        right = rng.randrange(len(vocab))
        if (merged_token := vocab[left] + vocab[right]) not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(merged_token)
    return merges, vocab


def apply_merges(word: str, merges: list[Merge]) -> list[int]:
    tokens = [SYMBOLS[symbol] for symbol in word]
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


def test_automaton_encoding_and_accepted_sequences_match_naive_bpe():
    for seed in range(40):
        merges, vocab = random_merges(random.Random(seed))
        automaton = TokenAutomaton(SYMBOLS, merges)
        for word in (
            "".join(symbols)
            for length in range(9)
            for symbols in product(SYMBOLS, repeat=length)
        ):
            assert automaton.encode(word) == apply_merges(word, merges)
        for path in product(range(len(vocab)), repeat=3):
            final_state = reduce(
                lambda state, token: (
                    None if state is None else automaton.follow(state, token)
                ),
                path,
                0,
            )
            assert (final_state is not None) == (
                apply_merges("".join(vocab[token] for token in path), merges)
                == list(path)
            )


@pytest.mark.parametrize(
    "merges", [[Merge(0, 2, 3), Merge(0, 1, 2)], [Merge(0, 1, 2), Merge(0, 1, 2)]]
)
def test_rejects_out_of_order_or_duplicate_merges(merges):
    with pytest.raises(ValueError, match="new token"):
        TokenAutomaton(SYMBOLS, merges)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=200, database=None)
@given(texts=TEXTS)
def test_codec_matches_library_on_arbitrary_text(name, texts):
    codec, library = codec_and_library(name)
    ids = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids))) == [
        tokenize_with_library(library, text)[1:] for text in texts
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(texts=TEXTS)
def test_deduplicating_runs_before_encoding_preserves_token_ids(
    tokenizer, library_tokenizer, texts
):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        tokenize_with_library(library_tokenizer, text)[1] for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_codec_matches_library_on_edge_case_rows(name, odd_documents, odd_rows):
    codec, library = codec_and_library(name)
    expected = [
        (doc_id, *tokenize_with_library(library, text)) for doc_id, text in odd_rows
    ]
    assert to_multiset(
        encode_documents(odd_documents, codec, and_decode=True)
    ) == Counter(expected)
    decoded_df = decode_documents(encode_documents(odd_documents, codec), codec)
    assert to_multiset(decoded_df) == Counter((row[0], row[-1]) for row in expected)


@pytest.mark.parametrize("load", [BpeCodec, ByteTokenizer.from_file])
def test_rejects_tokenizer_with_add_prefix_space(tmp_path, load):
    definition = read_definition(tokenizer_file(jobs.BYTE_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError):
        load(str(tmp_path / "prefixed.json"))


def test_decode_skips_null_and_unknown_ids(spark):
    codec, library = codec_and_library(jobs.WORD_TOKENIZER)
    ids = [320, 4_000_000, 321]
    df = spark.createDataFrame(
        [(1, None), (2, np.array(ids, TOKEN_ID).tobytes())], "doc_id long, ids binary"
    )
    assert dict(decode_documents(df, codec).collect()) == {
        1: "",
        2: library.decode(ids),
    }


def test_empty_input_returns_no_rows(spark):
    codec, _ = codec_and_library(jobs.WORD_TOKENIZER)
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


def test_sample_corpus_digests_match_library(spark, sample_dir):
    _, library = codec_and_library(jobs.WORD_TOKENIZER)
    expected = Counter()
    for row in jobs.read_table(spark, sample_dir, "documents").collect():
        token_count, ids, decoded = tokenize_with_library(library, row.text)
        expected[
            row.doc_id,
            token_count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        ] += 1
    assert to_multiset(jobs.token_digests(spark, sample_dir)) == expected
