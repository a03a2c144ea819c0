"""Incrementally scan all file versions for credentials, without scanning any content twice.

Each text is a content-addressed blob keyed by its SHA-256. A result store records which rule
versions have been applied to each blob, along with their findings. A run scans only the missing
(blob, rule version) pairs, then joins the findings back to every row that contains the blob. Only
built-in Spark SQL functions are used.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimcast.functions.columns import quoted
from rimcast.llm.expressions import let, unique_column_name, text_or_empty
from rimcast.llm.skew import salted_join
from rimcast.sources.folders import list_dir, is_write_complete, new_work_dir
from rimcast.sources.frames import store

PLACEHOLDER = "[SECRET]"

_LEDGER_SCHEMA = (
    "blob binary, rules array<string>,"
    " findings array<struct<rule: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex whose only capture group is the secret and ends the match.

    Matches are leftmost and non-overlapping. Those that capture fewer than ``shortest`` characters
    are then dropped. A finding spans the capture group or, with ``whole_match``, the entire match,
    including any prefix such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    shortest: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's id in the result store. Any edit changes it and triggers a full rescan."""
        digest = hashlib.sha256(f"{self.shortest} {self.pattern}".encode()).hexdigest()
        return f"{self.kind}@{digest[:12]}{'-whole' if self.whole_match else ''}"


# Values assigned to sensitive variable names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", shortest=20),
    Rule("hex", r"([0-9a-f]{24,})"),
)

# Credentials identified by their published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z0-9 ]*?PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        shortest=32,
    ),
    Rule("web_token", r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,})"),
    Rule("bearer", r"Bearer ([A-Za-z0-9._~+/-]{20,}=*)"),
    Rule("url_password", r"://[^\s:/@]*+:([^\s/@]{3,}+)(?=@)"),
    Rule("github_token", r"(gh[oprsu]_[A-Za-z0-9]{36,})"),
    Rule("slack_token", r"(xox[abprs]-[A-Za-z0-9-]{10,})"),
)

RULES = BASE_RULES + FORMAT_RULES


def blob_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest that identifies a text in the result store."""
    return F.unhex(F.sha2(text, 256))


def _rule_matches(rule: Rule) -> Column:
    """Return a pending rule's matches, each with its end offset relative to the previous end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("secret"),
    )
    matches = F.transform(
        segments,
        lambda segment, index: F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match" if rule.whole_match else "secret"]).alias(
                "length"
            ),
            (F.length(segment["secret"]) >= rule.shortest).alias("counts"),
        ),
    )
    is_pending = F.array_contains("rules", rule.version)
    return F.when(is_pending & text.rlike(rule.pattern), matches).otherwise(F.array())


def _scan(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one scan result per blob. The input is partitioned by blob, so no shuffle is needed."""
    matches = pending.select(
        "blob", "rules", F.inline_outer(F.concat(*map(_rule_matches, rules)))
    )
    window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = matches.withColumn("end", F.sum("advance").over(window))
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return with_offsets.groupBy("blob", "rules").agg(
        F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    )


@dataclass(frozen=True)
class ScanResultStore:
    """Scan results, stored as one Parquet directory per run. Secret values are never stored.

    Incomplete directories are ignored, so an interrupted run is safe to retry.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Read the applied ``rules`` and their ``findings``, with one row per blob and run."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*self._runs())

    def due(
        self,
        file_versions: DataFrame,
        rules: Sequence[Rule] = RULES,
        text_col: str = "text",
    ) -> DataFrame:
        """Return each ``blob`` that needs scanning, with its ``text`` and pending ``rules``.

        Blobs are deduplicated map-side before the shuffle, so a hot blob causes no skew. Later runs
        first identify pending blobs from their hashes alone. If that list is small enough for Spark
        to broadcast, only the text of pending blobs is shuffled.
        """
        content = text_or_empty(text_col)
        blobs = file_versions.select(
            blob_hash(content).alias("blob"), content.alias("text")
        )
        all_rules = F.lit([rule.version for rule in rules])
        if not self._runs():
            return blobs.dropDuplicates(["blob"]).withColumn("rules", all_rules)
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(all_rules, F.coalesce("seen", F.array())).alias(
            "rules"
        )
        pending = (
            blobs.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select("blob", pending_rules)
        )
        pending = store(
            pending.where(F.size("rules") > 0), new_work_dir(self.spark, "due-blobs")
        )
        return (
            blobs.dropDuplicates(["blob"])
            .join(pending, "blob", "semi")
            .join(pending, "blob")
        )

    def update(
        self,
        file_versions: DataFrame,
        rules: Sequence[Rule] = RULES,
        text_col: str = "text",
    ) -> DataFrame:
        """Scan new (blob, rule version) pairs and return the entries added to the store."""
        run_path = f"{self.folder}/run-{uuid.uuid4().hex}"
        _scan(self.due(file_versions, rules, text_col), rules).write.parquet(run_path)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(run_path)

    def secrets(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return the blobs that have findings for these rule versions, with their ``secrets``."""
        rule_position = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        )
        findings = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("place", rule_position)
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
        kinds = F.lit([rule.kind for rule in rules])
        secrets = F.transform(
            sorted_spans,
            lambda span: F.struct(
                kinds[span["place"] - 1].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return (
            findings.where(F.col("place") > 0)
            .groupBy("blob")
            .agg(secrets.alias("secrets"))
        )

    def _runs(self) -> list[str]:
        run_paths = [
            f"{self.folder}/{name}" for name in list_dir(self.spark, self.folder)
        ]
        return [path for path in run_paths if is_write_complete(self.spark, path)]


def find_secrets(
    file_versions: DataFrame,
    result_store: ScanResultStore,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> DataFrame:
    """Update the result store and add ``secrets`` to every row, regardless of path or version.

    ``secrets`` is an array of (``kind``, ``start``, ``end``), sorted by start and then rule order.
    Offsets are in code points, with an exclusive end. Text of any length is scanned in full, and
    null or empty text gives an empty array. Duplicate rows each get the same array, other columns
    pass through even if null, an existing ``secrets`` column is replaced, and empty input gives an
    empty result.
    """
    result_store.update(file_versions, rules, text_col)
    blob_col = unique_column_name(file_versions, "blob")
    findings_col = unique_column_name(file_versions, "found")
    hashed = file_versions.withColumn(blob_col, blob_hash(text_or_empty(text_col)))
    joined = salted_join(
        hashed, result_store.secrets(rules).toDF(blob_col, findings_col), blob_col
    )
    return joined.withColumn("secrets", F.coalesce(findings_col, F.array())).drop(
        blob_col, findings_col
    )


def redact_secrets(text_col: str = "text", placeholder: str = PLACEHOLDER) -> Column:
    """Replace each span in ``secrets`` with a placeholder, merging overlapping or adjacent spans."""
    original = F.col(quoted(text_col))
    secrets = F.col("secrets")
    # With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(secrets["end"]), 0).alias("low"),
        F.array_append(F.sort_array(secrets["start"]), F.length(original)).alias(
            "high"
        ),
    )
    unredacted_spans = F.filter(
        gaps,
        lambda gap, i: (gap["low"] < gap["high"]) | (i == 0) | (i == F.size(secrets)),
    )

    def extract_unredacted(characters: Column) -> Column:
        return F.transform(
            unredacted_spans,
            lambda gap: F.array_join(
                F.slice(characters, gap["low"] + 1, gap["high"] - gap["low"]), ""
            ),
        )

    redacted = F.array_join(let(F.split(original, ""), extract_unredacted), placeholder)
    return F.when(F.size(secrets) > 0, redacted).otherwise(original)
