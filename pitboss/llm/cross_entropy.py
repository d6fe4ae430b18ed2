"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the target corpus and a background model on all documents being
scored. Both use the same order, smoothing (interpolated Witten-Bell) and byte-level tokenizer, so there are no
out-of-vocabulary tokens. The lower a document's per-token loss under the target model relative to the background
model, the more similar it is to the target.

The models grow with the corpus, so they are kept as DataFrames. Documents are grouped into size-bounded blocks, and
each block looks up each distinct n-gram once. This limits join skew, as even the hottest key has one row per block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    try_divide,
)

from pitboss.llm.batches import (
    MEGABYTE,
    iter_rows,
    bounded_slices,
    map_batches,
    map_slices,
    sanitize_text,
)
from pitboss.llm.ragged import lengths_to_offsets
from pitboss.llm.tokens import ENCODING_BYTES, ByteTokenizer, unpack_ids
from pitboss.session import stage

_MODELS = ("target", "background")
_COUNTS_SCHEMA = "grams array<long>, counts array<long>"


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    tokenizer: ByteTokenizer,
    *,
    order: int = 2,
    block_bytes: int = 8 * MEGABYTE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and their difference, ``score``, per row.

    ``target`` is a separate corpus or, if it has no text column, the ids of the documents to use as the target.
    Losses are in bits per token, and a lower score is closer to the target. Every text ends with a boundary token, so
    null and empty texts have one token and a finite score. Neither corpus is sampled or deduplicated.
    An empty target yields a uniform token distribution. Null ids are kept, and other columns are ignored.
    Empty input produces empty output.
    """
    vocab_size = tokenizer.size + 1
    if order < 1 or vocab_size**order >= 2**63:
        raise ValueError(
            f"{order} tokens of this vocabulary do not fit into one 64-bit key"
        )
    text = sanitize_text(text_col).alias("text")
    rows = documents.select(col(id_col).cast("long").alias("doc_id"), text)
    block_schema = (
        f"doc_ids array<long>, lengths array<long>, tokens binary, {_COUNTS_SCHEMA}"
    )
    blocks = map_slices(
        rows,
        tokenizer,
        partial(_build_token_block, order=order),
        block_schema,
        max_bytes=block_bytes,
    )
    blocks = stage(blocks.withColumn("block", monotonically_increasing_id()))
    if text_col in target.columns:
        count_fn = partial(_count_text_ngrams, order=order)
        target_counts = map_slices(
            target.select(text),
            tokenizer,
            count_fn,
            _COUNTS_SCHEMA,
            max_bytes=block_bytes,
        )
    else:
        target_counts = _count_ngrams_for_ids(
            blocks,
            target.select(col(id_col).cast("long").alias("doc_id")),
            order,
            vocab_size,
        )

    losses = _compute_ngram_losses(
        stage(_merge_corpus_counts(target_counts, blocks)), order, vocab_size
    )
    block_losses = blocks.select(
        col("block").alias("for_block"), explode("grams").alias("gram")
    ).join(losses, "gram")
    num_partitions = max(blocks.count(), 1)
    return (
        blocks.drop("grams", "counts")
        .repartition(num_partitions, "block")
        .groupBy("block")
        .cogroup(
            block_losses.repartition(num_partitions, "for_block").groupBy("for_block")
        )
        .applyInArrow(
            lambda block, losses: _score(block, losses, order, vocab_size),
            "doc_id long, n_tokens long, target_loss double, background_loss double",
        )
        .withColumn("score", col("target_loss") - col("background_loss"))
    )


def _encode(tokenizer: ByteTokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, appending a boundary token to each, and return the flat tokens and per-text lengths."""
    encoded = [
        tokenizer.encode(texts[text_slice])
        for text_slice in bounded_slices(texts, ENCODING_BYTES)
    ]
    ids, offsets = unpack_ids(pa.concat_arrays(encoded))
    return (
        np.insert(
            ids.astype(np.min_scalar_type(tokenizer.size)), offsets[1:], tokenizer.size
        ),
        np.diff(offsets) + 1,
    )


def _encode_ngrams(tokens: np.ndarray, order: int, vocab_size: int) -> np.ndarray:
    """Encode the n-gram ending at each token in base ``vocab_size``, left-padding each text with boundary tokens."""
    boundary_id = vocab_size - 1
    history = [tokens]
    for _ in range(1, order):
        shifted = np.roll(history[-1], 1)
        if len(history) > 1:
            shifted[history[-1] == boundary_id] = boundary_id
        history.append(shifted)
    ngrams = np.zeros(len(tokens), np.int64)
    for digits in reversed(history):
        ngrams *= vocab_size
        ngrams += digits
    return ngrams


def _count_ngrams(tokens: np.ndarray, order: int, vocab_size: int) -> dict:
    ngrams, counts = (
        pc.value_counts(_encode_ngrams(tokens, order, vocab_size))
        .sort(by="values")
        .flatten()
    )
    return {"grams": [ngrams.to_numpy()], "counts": [counts.to_numpy()]}


def _count_text_ngrams(
    tokenizer: ByteTokenizer, rows: pa.RecordBatch, order: int
) -> dict:
    """Return a single row of n-gram counts for a batch of texts."""
    return _count_ngrams(_encode(tokenizer, rows["text"])[0], order, tokenizer.size + 1)


def _build_token_block(
    tokenizer: ByteTokenizer, rows: pa.RecordBatch, order: int
) -> dict:
    """Return a single row with the batch's n-gram counts and its tokens, stored to avoid tokenizing again."""
    tokens, lengths = _encode(tokenizer, rows["text"])
    return {
        "doc_ids": [rows["doc_id"].to_pylist()],
        "lengths": [lengths],
        "tokens": [zstandard.compress(tokens.tobytes())],
        **_count_ngrams(tokens, order, tokenizer.size + 1),
    }


def _count_ngrams_for_ids(
    blocks: DataFrame, ids: DataFrame, order: int, vocab_size: int
) -> DataFrame:
    """Count the given documents' n-grams from each block's stored tokens. The document lookup joins only ids."""

    def count_partition(batches):
        for block in iter_rows(
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            is_selected = np.isin(np.arange(len(block["lengths"])), block["places"])
            tokens = _decompress_tokens(block["tokens"], vocab_size)[
                np.repeat(is_selected, block["lengths"])
            ]
            yield _count_ngrams(tokens, order, vocab_size)

    matches = blocks.select(
        "block", posexplode("doc_ids").alias("place", "doc_id")
    ).join(ids, "doc_id", "left_semi")
    positions = stage(
        matches.groupBy("block").agg(collect_list("place").alias("places"))
    )
    return map_batches(
        blocks.select("block", "lengths", "tokens").join(positions, "block"),
        count_partition,
        _COUNTS_SCHEMA,
    )


def _decompress_tokens(compressed: bytes, vocab_size: int) -> np.ndarray:
    return np.frombuffer(
        zstandard.decompress(compressed), np.min_scalar_type(vocab_size - 1)
    )


def _merge_corpus_counts(target: DataFrame, background: DataFrame) -> DataFrame:
    """Aggregate per-block counts into ``target`` and ``background`` totals for each ``gram``."""
    target, background = (
        blocks.select(inline(arrays_zip("grams", "counts")))
        for blocks in (target, background)
    )
    return (
        target.selectExpr("grams AS gram", "counts AS target", "0L AS background")
        .unionByName(
            background.selectExpr(
                "grams AS gram", "0L AS target", "counts AS background"
            )
        )
        .groupBy("gram")
        .agg(*(F.sum(model).alias(model) for model in _MODELS))
    )


def _compute_ngram_losses(counts: DataFrame, order: int, vocab_size: int) -> DataFrame:
    """Compute each model's negative log-probability, in bits, for the last token of each ``gram``."""
    loss_cols = ((-log2(model)).cast("float").alias(model) for model in _MODELS)
    return _estimate_probabilities(counts, order, vocab_size).select("gram", *loss_cols)


def _estimate_probabilities(
    counts: DataFrame, order: int, vocab_size: int
) -> DataFrame:
    """Convert counts to Witten-Bell smoothed probabilities. Each context or suffix has at most ``vocab_size`` rows."""
    backoff_cols = {model: f"shorter_{model}" for model in _MODELS}
    if order == 1:
        counts = counts.withColumns(
            {name: lit(1 / vocab_size) for name in backoff_cols.values()}
        )
    else:
        suffix = col("gram") % vocab_size ** (order - 1)
        lower_order = counts.groupBy(suffix.alias("gram")).agg(
            *(F.sum(model).alias(model) for model in _MODELS)
        )
        lower_order = _estimate_probabilities(
            lower_order, order - 1, vocab_size
        ).withColumnsRenamed({"gram": "suffix", **backoff_cols})
        counts = counts.withColumn("suffix", suffix).join(lower_order, "suffix")
    context_window = Window.partitionBy(expr(f"gram div {vocab_size}"))

    def smooth(model: str):
        total = F.sum(model).over(context_window)
        num_types = count_if(col(model) > 0).over(context_window)
        return coalesce(
            try_divide(
                col(model) + num_types * col(backoff_cols[model]), total + num_types
            ),
            backoff_cols[model],
        )

    return counts.select("gram", *(smooth(model).alias(model) for model in _MODELS))


def _score(block: pa.Table, losses: pa.Table, order: int, vocab_size: int) -> pa.Table:
    lengths = block["lengths"][0].values.to_numpy()
    tokens = _decompress_tokens(block["tokens"][0].as_py(), vocab_size)
    loss_idx = pc.index_in(
        _encode_ngrams(tokens, order, vocab_size), losses["gram"]
    ).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    mean_losses = {
        f"{model}_loss": np.add.reduceat(
            losses[model].to_numpy().astype(np.float64)[loss_idx], starts
        )
        / lengths
        for model in _MODELS
    }
    return pa.table(
        {"doc_id": block["doc_ids"][0].values, "n_tokens": lengths, **mean_losses}
    )
