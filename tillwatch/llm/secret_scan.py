"""Incrementally scan every version of every file for secrets, skipping content already scanned.

Each version's content is a blob, addressed by its SHA-256. A ledger records the rule versions that
each blob has been scanned with, along with their findings. It stores offsets, never the secrets.
Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillwatch.functions.evaluation import evaluate_once
from tillwatch.llm.columns import let, named, text_or_empty
from tillwatch.llm.joins import salted_lookup
from tillwatch.storage import Folder, materialize


@dataclass(frozen=True)
class Rule:
    """A Java regex that must not match the empty string. Matches are leftmost and non-overlapping.

    Matches whose ``secret_group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule. Any edit triggers a rescan of all blobs for this rule only."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented formats of common credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_FINDINGS_TYPE = "array<struct<start: bigint, end: bigint, rule_version: string>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and return each row's ``path_cols``, ``blob`` and ``findings``.

    ``path_cols`` locate a file version, for example by repository, commit and file name. They may
    be null or duplicated, and each input row produces one output row. Findings have a ``kind``, and
    a ``start`` and exclusive ``end`` in code points. They are sorted by start, then by position in
    ``rules``. A null text is treated as an empty blob with no findings. Long texts are scanned in
    full.

    The ledger is append-only and each row is self-contained. A failed or concurrent run may leave
    missing or duplicate entries, and neither affects the results.
    """
    path = struct(*map(named, path_cols))
    contents = versions.select(
        path.alias("path"), text_or_empty(text_col).alias("text")
    )
    contents = contents.withColumn("blob", evaluate_once(unhex(sha2("text", 256))))
    paths = materialize(contents.select("path", "blob"))
    unscanned = materialize(
        _find_unscanned_blobs(
            paths, read_ledger(versions.sparkSession, ledger_path), rules
        )
    )
    if not unscanned.isEmpty():
        blobs_to_scan = contents.withColumn("path_hash", xxhash64("path"))
        blobs_to_scan = blobs_to_scan.join(unscanned, ["blob", "path_hash"])
        _scan_blobs(blobs_to_scan, rules).write.mode("append").parquet(ledger_path)
    findings = _findings_by_blob(read_ledger(versions.sparkSession, ledger_path), rules)
    return salted_lookup(paths, findings, "blob").select(
        "path.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger: one row per ``blob`` scan, with its ``rule_versions`` and ``findings``."""
    Folder(spark, path).create()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(path)


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob with pending ``rule_versions`` and the hash of one path to read it from."""
    blobs = paths.groupBy("blob").agg(F.min(xxhash64("path")).alias("path_hash"))
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    pending_versions = array_except(_rule_versions(rules), coalesce("seen", array()))
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", "path_hash", pending_versions.alias("rule_versions"))
        .where(size("rule_versions") > 0)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return ledger rows. End offsets are a running sum of gap and match lengths."""
    matches = concat(*(coalesce(_match_lengths(rule), array()) for rule in rules))
    match_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end = col("end")
    finding = struct((end - col("length")).alias("start"), end, "rule_version")
    return (
        blobs.select("blob", "rule_versions", inline_outer(matches))
        .distinct()
        .repartition("blob")
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("passes"), finding)).alias("findings"))
    )


def _match_lengths(rule: Rule) -> Column:
    """Return each match's length and preceding gap, or null if none or the rule is not pending."""
    text, pattern = col("text"), lit(rule.pattern)

    def build_match_structs(secrets: Column) -> Column:
        full_matches = (
            regexp_extract_all(text, pattern, 0) if rule.secret_group else secrets
        )
        gaps = F.slice(split(text, rule.pattern), 1, size(secrets))
        matches = arrays_zip(
            gaps.alias("gap"), full_matches.alias("whole"), secrets.alias("secret")
        )
        match_structs = transform(
            matches.cast("array<struct<gap: string, whole: string, secret: string>>"),
            lambda match, index: struct(
                lit(rule.version).alias("rule_version"),
                index.alias("number"),
                length(match["gap"]).alias("gap"),
                length(match["whole"]).alias("length"),
                (length(match["secret"]) >= rule.min_length).alias("passes"),
            ),
        )
        return when(size(secrets) > 0, match_structs)

    is_pending = array_contains("rule_versions", rule.version)
    return when(
        is_pending,
        let(regexp_extract_all(text, pattern, rule.secret_group), build_match_structs),
    )


def _findings_by_blob(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's findings for the current rule versions, from this run or earlier ones."""
    rule_no = array_position(_rule_versions(rules), col("rule_version")).cast("int")
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = sort_array(collect_set(struct("start", "rule_no", "end")))
    findings = transform(
        sorted_findings,
        lambda finding: struct(
            element_at(kinds, finding["rule_no"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        ledger.select("blob", inline("findings"))
        .withColumn("rule_no", rule_no)
        .where(col("rule_no") > 0)
        .groupBy("blob")
        .agg(findings.alias("findings"))
    )
