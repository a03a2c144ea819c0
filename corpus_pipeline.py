"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir). All but the last preserve the input columns, regardless
of their names, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.llm.jaccard import deduplicate_documents
from rimcast.llm.memory import release_driver_memory
from rimcast.llm.packing import pack_documents
from rimcast.llm.quality import evaluate_quality
from rimcast.llm.queries import build_piece_report, train_toxicity_model
from rimcast.llm.secret_scan import ScanResultStore, find_secrets, redact_secrets
from rimcast.llm.tables import read_table
from rimcast.llm.toxicity import score_toxicity
from rimcast.sources.folders import new_work_dir
from rimcast.sources.frames import store


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the text and nest the source row in a struct to avoid column name collisions."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in ``sf_dir``.

    Texts are scored in full, and a score of exactly 0.5 counts as toxic. Null and empty texts are
    kept, and duplicate rows are either all kept or all dropped.
    """
    scored = score_toxicity(
        _nest_source_row(docs), train_toxicity_model(spark, sf_dir), evidence=0
    )
    return scored.where(F.col("predicted") == 0).select("row.*")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Texts are evaluated in full, and a value exactly at a rule's threshold passes. Duplicate rows
    are either all kept or all dropped.
    """
    return evaluate_quality(_nest_source_row(docs)).where("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts with a Jaccard similarity of at least 0.8 over five-word shingles.

    Texts are compared in full. Each group keeps the row with the smallest id (nulls last), and
    duplicate rows are kept once. Null and empty texts never match other texts and are kept.
    """
    return deduplicate_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``.

    Texts are scanned in full, and overlapping secrets share one placeholder. All rows are kept,
    including duplicates. Null, empty and secret-free texts are unchanged.
    """
    scan_store = ScanResultStore(spark, new_work_dir(spark, "secret-ledger"))
    # Blank the nested copy of the text so that it does not pass through the join twice.
    nested = _nest_source_row(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    scanned = find_secrets(nested, scan_store).withColumn("text", redact_secrets())
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return scanned.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their ids and sequence positions.

    Long texts are split without losing tokens; null or empty texts yield only the end token.
    Duplicate rows and null ids are packed normally, and the order of equal-length chunks is
    unspecified. Other columns are ignored.
    """
    chunks = pack_documents(docs)
    # The parsed tokenizer is now embedded in the query plan, so the driver's copy can be freed.
    release_driver_memory(spark)
    return build_piece_report(chunks, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing to Parquet between stages."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
