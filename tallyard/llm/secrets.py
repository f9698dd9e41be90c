"""Detect credentials and distinguish live ones from examples by their number of distinct owners.

A real key belongs to one owner. A key shared by many is assumed to be copied from documentation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import pack_columns
from tallyard.llm.spans import find_matches, sort_spans
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage

LIVE = "live"
COPIED = "copied"
PLACEHOLDER = "placeholder"


class Detector(NamedTuple):
    """A regex whose matches are candidates if group ``secret`` has at least ``least`` characters.

    Texts that do not contain the ``hint`` substring are skipped.
    """

    pattern: str
    secret: int = 0
    least: int = 1
    hint: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""

# Base candidates are always reported.
BASE_DETECTORS = {
    "assign": Detector(
        f"(?i)(?=[apst])(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        2,
        6,
    ),
    "access": Detector("AKIA[A-Z0-9]++", least=20, hint="AKIA"),
    "hex": Detector("[0-9a-f]{24,}+"),
}
# Publicly documented credential formats. Matches are reported only if classified as live.
EXTENDED_DETECTORS = {
    "github": Detector(r"gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_\w{22,}+", hint="_"),
    "slack": Detector("xox[abprs]-[A-Za-z0-9-]{10,}+", hint="xox"),
    "stripe": Detector("[sr]k_live_[A-Za-z0-9]{16,}+", hint="k_live_"),
    "google": Detector(r"AIza[\w-]{35}", hint="AIza"),
    "jwt": Detector(r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", hint="eyJ"),
    "bearer": Detector(r"Bearer ([\w.~+/-]{20,}+=*+)", 1, hint="Bearer "),
    "url": Detector(r"://[^\s:/@]++:([^\s/@]++)@", 1, 6, hint="://"),
    "private_key": Detector(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)-----END [A-Z ]++-----",
        secret=1,
        hint="PRIVATE KEY",
    ),
}
DETECTORS = BASE_DETECTORS | EXTENDED_DETECTORS

# Common placeholder values used in place of a real credential.
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|password|your|xxxx|123456|abcdef"
)
MIN_DISTINCT_CHARS = 6


def find_candidate_secrets(text: Column) -> Column:
    """Return candidate secret spans, with a hash and ``plausible`` flag instead of the value."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def detect(kind: str, detector: Detector) -> Column:
        def extract_secret(match: Column) -> Column:
            return F.regexp_extract(match.value, detector.pattern, detector.secret)

        def build_candidate(match: Column) -> Column:
            secret = extract_secret(match)
            has_enough_distinct = (
                F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARS
            )
            return F.struct(
                *(match[field].alias(field) for field in ("kind", "start", "end")),
                F.sha2(secret, 256).alias("secret_sha256"),
                (has_enough_distinct & ~secret.rlike(PLACEHOLDER_PATTERN)).alias(
                    "plausible"
                ),
            )

        matches = find_matches(
            text, kind, detector.pattern, text.contains(detector.hint)
        )
        long_enough = F.filter(
            matches, lambda m: F.length(extract_secret(m)) >= detector.least
        )
        return F.transform(long_enough, build_candidate)

    return F.concat(*(detect(kind, detector) for kind, detector in DETECTORS.items()))


def count_owners_and_repositories(findings: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per ``secret_sha256``; null counts as a value.

    Each step pre-aggregates before its shuffle, so even a secret in a third of rows causes no skew.
    """
    locations = findings.select("secret_sha256", "owner", "repository").distinct()
    per_owner = (
        locations.groupBy("secret_sha256", "owner").count().groupBy("secret_sha256")
    )
    return per_owner.agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def scan_secrets(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """Return the ``keep`` columns, then each document's secret ``spans`` sorted by start offset.

    A span has ``kind``, ``start``, ``end``, ``secret_sha256``, corpus-wide counts of the ``owners``
    and ``repositories`` containing the secret, and a ``verdict``. The verdict is ``copied`` if the
    secret exceeds ``max_owners``, or has multiple owners and exceeds ``max_repositories``.
    Otherwise it is ``live`` if the value looks like a credential and ``placeholder`` if not. A key
    widely reused by one owner is thus still live. Secrets are not stored or shuffled in plaintext.

    Null or empty text has no spans. A null owner or repository counts as a distinct value. The
    output has one row per input row, and duplicate rows do not affect verdicts. Empty input gives
    empty output. A ``keep`` column named ``spans`` is overwritten.
    """
    df = docs.select(
        F.monotonically_increasing_id().alias("serial"),
        pack_columns(keep, without=["spans"]).alias("kept"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        find_candidate_secrets(F.col("text")).alias("found"),
    )
    df = stage(df)
    findings = df.select("serial", "owner", "repository", F.inline("found"))

    owners = F.col("owners")
    is_base = F.col("kind").isin(list(BASE_DETECTORS))
    is_copied = (owners > max_owners) | (
        (owners > 1) & (F.col("repositories") > max_repositories)
    )
    verdict = (
        F.when(is_copied, COPIED).when(F.col("plausible"), LIVE).otherwise(PLACEHOLDER)
    )
    span = F.struct(
        "kind", "start", "end", "secret_sha256", "owners", "repositories", "verdict"
    )
    spans = (
        skew_aware_join(
            findings, count_owners_and_repositories(findings), "secret_sha256"
        )
        .withColumn("verdict", verdict)
        .filter(is_base | (F.col("verdict") == LIVE))
        .groupBy("serial")
        .agg(
            sort_spans(F.collect_list(span), list(DETECTORS), kind_first=False).alias(
                "spans"
            )
        )
    )
    flagged_df = (
        df.filter("size(found) > 0")
        .select("serial", "kept")
        .join(spans, "serial", "left")
    )
    clean_df = df.filter("size(found) = 0").select("kept")
    combined_df = flagged_df.unionByName(clean_df, allowMissingColumns=True)
    return combined_df.select("kept.*", F.coalesce("spans", F.array()).alias("spans"))
