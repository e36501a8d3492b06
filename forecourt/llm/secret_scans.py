"""Incremental secret scanning across all file versions, deduplicated by content.

Each distinct content is a blob, identified by its SHA-256. The ledger records which rule versions
each blob has been scanned with, along with their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, and findings are joined back to every path and version with
that blob. The ledger stores offsets, never the secrets. Only built-in Spark functions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import join_lookup, content_hash, text_or_empty
from forecourt.llm.spans import spans_or_empty, parts_outside_spans, collect_spans
from forecourt.operators.joins import lookup
from forecourt.operators.skew import temp_column_name
from forecourt.sources.batches import BatchLog
from forecourt.sources.scratch import materialize_with_count, stage

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one `kind` of secret. Bump `version` on every change to force a rescan.

    A finding is a full match of the Java regex `pattern`; matches are leftmost and non-overlapping.
    A match whose capture `group` is shorter than `min_length` is dropped but still consumes input.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def key(self) -> str:
        """The identifier of this rule version in the ledger."""
        return f"{self.kind}@{self.version}"


_NAMES = "password|passwd|secret|token|api_?key"

BASE_RULES = (
    Rule(
        "assign",
        1,
        rf"""(?i)({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        1,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*+",
    ),
    Rule("web_token", 1, r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "service_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{16,}"
    ),
    Rule("url_password", 1, r"://[^\s:/@]{1,64}+:[^\s:/@]{4,128}+@"),
)


class SecretLedger:
    """Persisted scan results per blob. Writes are atomic: an interrupted run commits nothing.

    Methods take rows with a `text` column and any other columns, such as a path and a version. Null
    text is treated as the empty blob, and duplicate rows each receive their blob's findings.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not all(re.fullmatch(r"\w+", rule.kind) for rule in rules):
            raise ValueError("the kind of a rule must be a plain word")
        self.rules = list(rules)
        self._log = BatchLog(spark, path)

    def scan(self, versions: DataFrame) -> None:
        """Scan each blob in `versions` with the rules not yet applied to it."""
        num_runs = len(self._log.batches)
        blobs = versions.select(
            content_hash().alias("blob"), text_or_empty().alias("text")
        )
        if num_runs:
            pending, pending_count = materialize_with_count(self._unseen(blobs), stage)
            if not pending_count:
                return
            blobs = lookup(blobs, pending, ["blob"])
        else:
            blobs = blobs.withColumn("rules", self._keys())
        self._log.append(
            self._entries(blobs.dropDuplicates(["blob"])), f"run-{num_runs}"
        )

    def scanned(self) -> DataFrame:
        """Return every pair of `blob` and `rule` version that has been scanned."""
        return self._log.read().select("blob", F.explode("rules").alias("rule"))

    def with_findings(self, versions: DataFrame) -> DataFrame:
        """Add a `findings` array of (`kind`, `start`, `end`) structs to already scanned rows.

        Offsets are in code points. Findings are sorted by start, then by rule order.
        """
        rank = F.array_position(self._keys(), F.col("rule")).alias("rank")
        kind = F.substring_index("rule", "@", 1).alias("kind")
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", rank, "end", kind))
        )
        fields = ("kind", "start", "end")
        findings = F.transform(
            sorted_findings, lambda x: F.struct(*(x[n].alias(n) for n in fields))
        )
        findings_by_blob = (
            self._findings().groupBy("blob").agg(findings.alias("findings"))
        )
        joined = join_lookup(versions, findings_by_blob, blob=content_hash())
        return joined.withColumn("findings", spans_or_empty("findings"))

    def redact(self, versions: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Mask findings in scanned rows with `placeholder`, merging overlapping or adjacent ones."""
        spans_col = temp_column_name("spans")
        text = F.col("text")
        spans_by_blob = collect_spans(self._findings(), ["blob"], spans_col)
        joined = join_lookup(versions, spans_by_blob, blob=content_hash())
        redacted = F.array_join(
            parts_outside_spans(text, F.col(spans_col)), placeholder
        )
        is_clean = F.col(spans_col).isNull()
        return joined.withColumn(
            "text", F.when(is_clean, text).otherwise(redacted)
        ).drop(spans_col)

    def _keys(self) -> Column:
        return F.lit([rule.key for rule in self.rules])

    def _findings(self) -> DataFrame:
        return self._log.read().filter(
            F.col("rule").isin([rule.key for rule in self.rules])
        )

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return each input `blob` with its pending `rules`, omitting fully scanned blobs."""
        scans = self._log.read().groupBy("blob")
        completed = scans.agg(F.flatten(F.collect_list("rules")).alias("done"))
        pending_rules = F.array_except(
            self._keys(), F.coalesce("done", F.array())
        ).alias("rules")
        candidates = blobs.select("blob").distinct().join(completed, "blob", "left")
        return candidates.select("blob", pending_rules).filter(F.size("rules") > 0)

    def _entries(self, blobs: DataFrame) -> DataFrame:
        """Build ledger rows: a marker per blob with the `rules` applied, and a row per finding."""
        matches = F.concat(F.array(F.lit(None)), *map(_find_matches, self.rules))
        exploded = blobs.select("blob", "rules", F.explode(matches).alias("match"))
        exploded = exploded.select("blob", "rules", "match.*")
        # Spark does not return match offsets, so derive them from a running sum of lengths.
        window = Window.partitionBy("blob", "rule").orderBy("number")
        end = F.sum(F.col("gap") + F.col("length")).over(window)
        is_scan_marker = F.col("rule").isNull()
        return (
            exploded.withColumn("end", end)
            .filter(is_scan_marker | F.col("counts"))
            .select(
                "blob",
                F.when(is_scan_marker, F.col("rules")).alias("rules"),
                "rule",
                (F.col("end") - F.col("length")).alias("start"),
                "end",
            )
        )


def _find_matches(rule: Rule) -> Column:
    """Return the matches in `text`, each with its preceding `gap`, if the rule is in `rules`."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.key).alias("rule"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("counts"),
        )

    should_extract = F.array_contains("rules", rule.key) & text.rlike(rule.pattern)
    return F.when(should_extract, F.transform(parts, build_match_struct)).otherwise(
        F.array()
    )
