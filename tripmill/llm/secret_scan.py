"""Secret scanning over every version of every file, with a ledger that makes each scan incremental.

A version's content is a *blob*, addressed by its SHA-256. The ledger is a Parquet dataset that records
which rule versions have scanned a blob and what they found; it stores positions, never the secrets. A run
scans only the (blob, rule version) pairs missing from the ledger, so unchanged files, copies and
reverts are skipped, and editing a rule triggers a rescan for that rule only.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.chunks import chunks
from tripmill.llm.documents import repartition_small_input, text_or_empty
from tripmill.toolkit.files import FileSystem, escape_glob
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.joins import broadcast_if_measured_small, broadcast_if_small
from tripmill.toolkit.scratch import Workspace, materialize

_FINDINGS_TYPE = "array<struct<rule: bigint, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<bigint>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """Finds leftmost, non-overlapping matches of an ASCII `pattern` whose `group` is at least `min_chars` long."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, which changes whenever the rule does."""
        definition = repr(
            (self.kind, self.pattern, self.group, self.min_chars)
        ).encode()
        return int.from_bytes(hashlib.sha256(definition).digest()[:8], signed=True)

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_chars
        ]


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,40}-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    Rule("url_password", r"://[^\s/:@]{1,256}:[^\s/@]{1,256}@"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{24,}=*"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretScan(NamedTuple):
    """The findings for all versions, with counts of the blobs and (blob, rule version) pairs scanned in this run."""

    findings: DataFrame
    scanned_blobs: int
    scanned_pairs: int


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> SecretScan:
    """Incrementally scan the `text` of `versions`, update the ledger, and join its findings back to every row.

    `keys` are the columns that identify a text, such as a path and a commit. Each row, including duplicates,
    yields these as the struct `place`, its `blob` hash in hexadecimal, and its `findings` as (`kind`, `start`,
    `end`) in code points, ordered by start and then by position in `rules`. A null text is treated as empty.

    The ledger is append-only, and each row records a scan together with its findings. An interrupted
    run therefore loses nothing, and duplicate entries are deduplicated on read.
    """
    spark, rules = versions.sparkSession, list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("a scan needs at least one rule")
    rule_versions = F.array(*(F.lit(rule.version).cast("long") for rule in rules))
    texts = repartition_small_input(
        versions.select(F.struct(*keys).alias("place"), text_or_empty().alias("text"))
    )
    # A cheap join key, used to fetch the text of one row per pending blob.
    join_key = F.struct(
        F.xxhash64("place").alias("place"), F.xxhash64("text").alias("text")
    ).alias("handle")
    row_hashes = materialize(
        texts.select("place", join_key, F.unhex(F.sha2("text", 256)).alias("blob")),
        "blobs",
    )

    with Workspace("blobs") as work:
        scanned = (
            _read_ledger(spark, ledger_path)
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        blobs = (
            row_hashes.groupBy("blob")
            .agg(F.min("handle").alias("handle"))
            .join(scanned, "blob", "left")
        )
        missing_rules = F.coalesce(F.array_except(rule_versions, "seen"), rule_versions)
        pending = work.materialize(
            blobs.select("handle", "blob", missing_rules.alias("rules")).filter(
                F.size("rules") > 0
            )
        )
        blob_count, pair_count = pending.agg(
            F.count("*"), F.zeroifnull(F.sum(F.size("rules")))
        ).first()
        if blob_count:
            pending = broadcast_if_small(
                pending, blob_count, row_bytes=128 + 8 * len(rules)
            )
            to_scan = texts.select(join_key, "text").join(pending, "handle")
            to_scan.select(
                "blob", "rules", _match_rules(rules).alias("findings")
            ).write.parquet(ledger_path, "append")

    cached_findings = _get_cached_findings(
        _read_ledger(spark, ledger_path), rules, rule_versions
    )
    joined = row_hashes.join(
        broadcast_if_measured_small(cached_findings, 48 * F.size("findings")),
        "blob",
        "left",
    )
    empty_findings = F.array().cast(cached_findings.schema["findings"].dataType)
    findings = joined.select(
        "place",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", empty_findings).alias("findings"),
    )
    return SecretScan(findings, blob_count, pair_count)


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not FileSystem(spark, path).exists(path):
        return create_local_df(spark, [], _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(escape_glob(path))


def _match_rules(rules: Sequence[Rule]) -> Column:
    """Match each row's `text` against the rule versions in its `rules` column, and return the findings."""
    rules_by_version = {rule.version: rule for rule in rules}
    result_type = pa.list_(
        pa.struct({"rule": pa.int64(), "start": pa.int32(), "end": pa.int32()})
    )

    def scan_batch(texts: pa.Array, rule_versions: pa.Array) -> pa.Array:
        findings = [
            [
                (version, *span)
                for version in pending_versions
                for span in rules_by_version[version].spans(text)
            ]
            for rows, chunk in chunks(texts)
            for text, pending_versions in zip(
                chunk.strings(), rule_versions[rows].to_pylist()
            )
        ]
        return pa.array(findings, result_type)

    return F.arrow_udf(scan_batch, _FINDINGS_TYPE)("text", "rules")


def _get_cached_findings(
    ledger: DataFrame, rules: Sequence[Rule], rule_versions: Column
) -> DataFrame:
    """Return (`blob`, `findings`) for the blobs that have findings from the current rule versions."""
    findings = ledger.select("blob", F.inline("findings")).withColumn(
        "number", F.array_position(rule_versions, F.col("rule"))
    )
    ordered = F.sort_array(F.collect_set(F.struct("start", "number", "end")))
    kinds = F.lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["number"].cast("int"))
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    by_blob = (
        findings.filter(F.col("number") > 0)
        .groupBy("blob")
        .agg(F.transform(ordered, resolve_kind).alias("findings"))
    )
    return materialize(by_blob, "findings")
