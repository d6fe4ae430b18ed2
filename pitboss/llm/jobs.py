"""Jobs that run the operators on a directory of corpus tables with the project's standard settings.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding,
label), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
Jobs with large outputs return digests instead, which are sufficient for comparing runs.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from pitboss.llm.batches import iter_rows, to_column_batches, map_batches
from pitboss.llm.bpe import BpeCodec, encode_documents
from pitboss.llm.chat import ChatTemplate, format_conversations, decode_conversations
from pitboss.llm.cross_entropy import cross_entropy_difference
from pitboss.llm.hard_negatives import mine_hard_negatives
from pitboss.llm.near_duplicates import near_duplicate_classes
from pitboss.llm.neighbours import PartitionIndex, select_valid_vectors
from pitboss.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from pitboss.llm.prefix_trie import NODE_COLUMNS, PrefixTrie
from pitboss.llm.quality_classifier import (
    ByteConvNet,
    fit_quality_classifier,
    score_quality,
)
from pitboss.llm.quality_rules import apply_quality_rules
from pitboss.llm.sharding import shard_layout
from pitboss.llm.tokens import ByteTokenizer, tokenizer_file
from pitboss.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from pitboss.llm.warc import read_archives, resolve_revisits, write_archives
from pitboss.session import scratch_dir, stage

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
QUERY_EVERY = 50
NEIGHBOURS = 5
ANCHOR_EVERY = 100
SHARDS = 24

# Maps each label to (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(label: str) -> Column:
    """Return a column that flags rows whose ``doc_id`` is in the test fold. Null ids are never held out."""
    num_folds, test_fold = HELD_OUT_FOLDS[label]
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(test_fold)
        .alias("held_out")
    )


def quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Fit the quality classifier on the training folds."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out("quality"))
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit the toxicity lexicon on the training folds."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out("toxic"))
    return fit_lexicon(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out("quality"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), predicted label and held-out flag."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out("toxic"), "score", "predicted")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it passes the quality rules, and how much text they remove."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_chars",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest ``doc_id``."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def target_likeness(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality training set and the full corpus."""
    documents = read_table(spark, data_dir, "documents")
    target_labels = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out("quality")
    )
    tokenizer = ByteTokenizer.from_file(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return cross_entropy_difference(
        documents, target_labels.select("doc_id"), tokenizer
    )


def packing_layout(
    documents: DataFrame,
    *,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids.

    If ``out_dir`` is given, also write the sequences there as Parquet. The directory must not already exist.
    """
    tokenizer = ByteTokenizer.from_file(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    pieces = split_into_pieces(documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if out_dir is None:
        return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    packed = stage(pack_pieces(pieces, SEQUENCE_TOKENS))
    assemble_sequences(packed).write.parquet(out_dir)
    return packed.drop("ids")


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``packing_layout`` on the documents table."""
    return packing_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BpeCodec(tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    return encode_documents(
        read_table(spark, data_dir, "documents"), codec, and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding itself, and log the measured recall."""
    vectors = select_valid_vectors(read_table(spark, data_dir, "embeddings"))
    index = PartitionIndex.build(vectors)
    queries = vectors.filter(col("id") % QUERY_EVERY == 0)
    probes, recall = index.tune(queries, NEIGHBOURS)
    log.info("searching %d partitions, for a measured recall of %.3f", probes, recall)
    return index.search(queries, NEIGHBOURS, probes)


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives, using every 100th embedding as an anchor."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_EVERY == 0)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts.

    The ``law`` column names the sharding strategy: balancing by byte size. Adding a shard would change the entire
    layout, so ``grown_shard`` is always null.
    """
    return shard_layout(
        read_table(spark, data_dir, "documents"), shards=SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def trie_digests(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes with ``ends_sha256``, a digest of the sorted, comma-separated ids ending at each node.

    A digest cannot be computed in parallel, so long lists are hashed incrementally, one ``ends`` row at a time.
    """

    def digest_batches(batches):
        return to_column_batches(
            _digest_id_list(*group)
            for group in groupby(iter_rows(batches), itemgetter("node"))
        )

    id_lists = trie.ends.repartition("node").sortWithinPartitions(
        "node", col("conv_ids")[0]
    )
    id_lists = id_lists.select(
        "node", array_join(col("conv_ids").cast("array<string>"), ",").alias("ids")
    )
    nodes = trie.nodes.join(
        map_batches(id_lists, digest_batches, "node binary, digest binary"),
        "node",
        "left",
    )
    return nodes.selectExpr(
        *NODE_COLUMNS, "coalesce(lower(hex(digest)), sha2('', 256)) AS ends_sha256"
    )


def _digest_id_list(node: bytes, parts: Iterable[dict]) -> dict:
    hasher = hashlib.sha256()
    for i, part in enumerate(parts):
        hasher.update(f"{',' if i else ''}{part['ids']}".encode())
    return {"node": node, "digest": hasher.digest()}


def archived_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read back each page's record metadata."""
    out_dir = out_dir or scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), out_dir)
    records = resolve_revisits(read_archives(spark, out_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_digests(turns: DataFrame, *, tokenizer_dir: str | None = None) -> DataFrame:
    """Format and decode conversations, returning sizes and digests of the turns and loss text per ``conv_id``.

    Single-row conversations are hashed before the shuffle, so only the text of multi-row conversations is shuffled.
    """

    def digest_batches(batches):
        return to_column_batches(
            _digest_conversation(*group)
            for group in groupby(iter_rows(batches), itemgetter("conv_id"))
        )

    template = ChatTemplate(
        ByteTokenizer.from_file(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    texts = {"turns": array_join(lines, ""), "loss": col("loss_text")}
    is_whole = col("is_whole")
    parts = decode_conversations(
        format_conversations(turns, template), template
    ).select(
        "conv_id",
        "section",
        "part",
        "is_whole",
        "formatted_chars",
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        *(
            when(is_whole, sha2(text, 256)).alias(f"{name}_sha256")
            for name, text in texts.items()
        ),
        *(when(~is_whole, text).alias(f"{name}_text") for name, text in texts.items()),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        sorted_parts,
        digest_batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Hash a conversation of any size one part at a time, since a digest cannot be computed in parallel."""
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    sizes = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        if part["is_whole"]:
            return {
                name: part[name]
                for name in ("conv_id", "turns_sha256", "loss_sha256", *sizes)
            }
        turns_hasher.update(part["turns_text"].encode())
        loss_hasher.update(part["loss_text"].encode())
        sizes = {name: total + part[name] for name, total in sizes.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
        **sizes,
    }
