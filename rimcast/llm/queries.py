"""Predefined reports that apply each corpus operator to its full table in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.llm import bpe, quality
from rimcast.llm.best_fit_packing import pack_best_fit
from rimcast.llm.conversation_repair import repair_conversations, build_repair_report
from rimcast.llm.embedding_dedup import find_near_duplicate_vectors
from rimcast.llm.expressions import text_or_empty
from rimcast.llm.hard_negatives import mine_hard_negatives
from rimcast.llm.jaccard import find_similar_documents
from rimcast.llm.licence_templates import BASE_TEMPLATES
from rimcast.llm.licences import find_licences
from rimcast.llm.packing import pack_documents
from rimcast.llm.quotations import format_chats, link_quotations
from rimcast.llm.quote_parsing import MatchConfig
from rimcast.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    ScanResultStore,
    find_secrets,
)
from rimcast.llm.sharding import assign_shards
from rimcast.llm.tables import read_table
from rimcast.llm.tokens import ID
from rimcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rimcast.sources.folders import new_work_dir

SHARDS = 24
IDS_PER_ANCHOR = 100

# Reported spans cover the whole assignment, whereas masking leaves the key name readable.
_REPORTED_BASE_RULES = tuple(replace(rule, whole_match=True) for rule in BASE_RULES)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_secret_report(docs: DataFrame, store: ScanResultStore) -> DataFrame:
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(docs, store, _REPORTED_BASE_RULES + FORMAT_RULES).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, using a new scan result store.

    Spans are formatted as ``kind:start:end``. An assignment's span covers both its key and value.
    """
    store = ScanResultStore(spark, new_work_dir(spark, "secret-ledger"))
    return _build_secret_report(_read_documents(spark, data_dir), store)


def incremental_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``secret_spans`` in two scans sharing a store; the second applies only new rules."""
    store = ScanResultStore(spark, new_work_dir(spark, "secret-ledger"))
    store.update(_read_documents(spark, data_dir), _REPORTED_BASE_RULES)
    return _build_secret_report(_read_documents(spark, data_dir), store)


def conversation_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat, with messages in reply order and quoted text removed."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quoted_conversations_as_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread message's unquoted text, parent message and position in reply order.

    Quoted words must match exactly. Positions start at 1 per thread, and a null body stays null.
    """
    messages = read_table(spark, data_dir, "thread_messages").selectExpr(
        "thread_id AS conv_id",
        "struct(posted_at, message_id, body IS NULL AS is_void) AS turn",
        "author AS role",
        "body AS text",
    )
    return link_quotations(messages, matching=MatchConfig(folded=False)).selectExpr(
        "turn.message_id",
        "conv_id AS thread_id",
        "role AS author",
        "parent_turn.message_id AS parent_id",
        "position + 1 AS position",
        "if(turn.is_void, NULL, text) AS text",
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts and whether it fails a base rule or passes all rules."""
    counts = {
        name: F.col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    base_failed = quality.TOO_SHORT.rejects(counts) | quality.REPETITIVE.rejects(counts)
    evaluated = quality.evaluate_quality(
        _read_documents(spark, data_dir), report=list(counts)
    )
    return evaluated.select("doc_id", *counts, base_failed.alias("base_failed"), "kept")


def build_piece_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select packed pieces with a checksum of their token ids, followed by ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of each document piece in the 1024-token training sequences."""
    return build_piece_report(pack_documents(_read_documents(spark, data_dir)))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels must not be trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with nearest examples as JSON ``evidence``."""
    return score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.to_json("evidence").alias("evidence"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label vectors at a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at a four-word shingle Jaccard threshold of 0.85."""
    return find_similar_documents(
        _read_documents(spark, data_dir), width=4, threshold=0.85
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, with the ``score`` of its best match."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "licences", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return find_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded text."""
    return bpe.decode(bpe.encode(_read_documents(spark, data_dir))).select(
        "doc_id",
        (F.octet_length("ids") / ID.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards whose row counts differ by at most 1.

    ``size`` is the text length in bytes plus eight for the id. With bounded loads, a row's shard
    also depends on the other rows, so ``grown_shard`` cannot be guaranteed and is left null.
    """
    text = text_or_empty("text")
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(records, "doc_id", SHARDS).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors, minimum-cost repair edits, and a hash of the result."""
    return build_repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's placement in the fewest 1024-token sequences found."""
    return pack_best_fit(_read_documents(spark, data_dir)).drop("ids")


def is_anchor() -> Column:
    """Return whether ``vec_id`` is in the 1% of ids used as anchors for hard negative mining."""
    return F.col("vec_id") % IDS_PER_ANCHOR == 0


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine up to five hard negatives for each anchor and each of its five positives."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())
