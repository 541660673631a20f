"""Detect credentials and distinguish leaks from examples by their ownership across the corpus.

A key shared by many unrelated owners was copied from a tutorial or a test. A high-entropy key with
a single owner is probably live, however many of that owner's repositories contain it. The scan uses
only Spark SQL expressions, and candidates are hashed before they are stored or shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.operators.lookup import salted_lookup
from flowslice.session import materialize_as_table


class Rule(NamedTuple):
    """A detection rule. A match is a candidate if its credential ``group`` meets ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Candidates from these rules are always reported.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Low-precision rules: passwords in URLs, and long tokens that have a well-known vendor prefix or
# mix upper case, lower case and digits. Their candidates are reported only if classified as live.
LOOSE_RULES = (
    Rule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{8,128})@", group=1),
    Rule("opaque", r"[A-Za-z0-9+_-]{24,}"),
)
VENDOR_PREFIX = (
    r"^(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_)"
)
MIXED_TOKEN = r"^(?=[^A-Z]*+[A-Z])(?=[^a-z]*+[a-z])(?=[^0-9]*+[0-9])(?!.*[a-z]{7})"
PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|redacted|x{6}|12345678"
)

BASE_KINDS = [rule.kind for rule in BASE_RULES]
MIN_BITS_PER_CHARACTER = 2.8


def scan(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id`` and ``findings``, sorted by start, rule.

    A finding has ``kind``, ``start`` and ``end`` (code points of the whole match, end exclusive),
    the credential's ``secret_sha256``, its ``n_owners`` and ``n_repositories`` counts, and a
    ``verdict``, which is the first of these that applies:

    - ``example``: it matches a placeholder pattern, has at least ``example_owners`` owners, or has
      multiple owners and at least ``example_repositories`` repositories;
    - ``inert``: it is not random enough to be a generated key;
    - ``live``: it has exactly one owner;
    - ``shared``: all other cases.

    Null text is treated as empty. Null counts as one owner, and as one repository per owner.
    Duplicate rows produce duplicate results but count once towards ownership. Other columns are
    ignored.
    """
    matches = materialize_as_table(_find_matches(documents, owner, repository))
    candidates = _with_offsets(matches.filter(col("rule").isNotNull())).filter(
        "is_candidate"
    )
    ownership = materialize_as_table(
        aggregate_ownership(matches.filter("is_candidate"))
    )
    is_widely_copied = (col("n_owners") >= example_owners) | (
        (col("n_owners") > 1) & (col("n_repositories") >= example_repositories)
    )
    verdict = (
        when(col("is_placeholder") | is_widely_copied, "example")
        .when(~col("looks_random"), "inert")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    kind = get(lit([rule.kind for rule in BASE_RULES + LOOSE_RULES]), col("rule"))
    detail_columns = [
        "start",
        "end",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
    ]
    finding = struct(kind.alias("kind"), *detail_columns).alias("finding")
    uncovered_candidates = _drop_covered_candidates(candidates)
    findings_by_row = (
        salted_lookup(
            uncovered_candidates, ownership, "secret_sha256", "n_matches", col("row")
        )
        .withColumn("verdict", verdict)
        .filter(_is_base_rule() | (col("verdict") == "live"))
        .groupBy("row")
        .agg(sort_array(collect_list(struct("start", "rule", finding))).alias("found"))
    )
    document_rows = matches.filter(zeroifnull("place") == 0).select("row", "doc_id")
    findings = coalesce("found.finding", array()).alias("findings")
    return document_rows.join(findings_by_row, "row", "left").select("doc_id", findings)


def aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count the owners, repositories and total matches for each ``secret_sha256``.

    Each step partially aggregates before its shuffle, so even a hot key found in every repository
    sends a task at most one row per upstream task.
    """
    return (
        candidates.groupBy("secret_sha256", "owner", "repository")
        .agg(count("*").alias("n_matches"))
        .groupBy("secret_sha256", "owner")
        .agg(count("*").alias("n_repositories"), F.sum("n_matches").alias("n_matches"))
        .groupBy("secret_sha256")
        .agg(
            count("*").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
            F.sum("n_matches").alias("n_matches"),
        )
    )


def _find_matches(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """Return one row per rule match, or one with a null ``place`` for a text with no matches."""
    texts = repartition_small_input(documents).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        col(owner).alias("owner"),
        col(repository).alias("repository"),
        sanitize_text().alias("text"),
    )
    match_arrays = [
        _rule_matches(*entry) for entry in enumerate(BASE_RULES + LOOSE_RULES)
    ]
    exploded = texts.select(
        "*", posexplode_outer(concat(*match_arrays)).alias("place", "match")
    )
    secret = col("match.secret")
    is_token = secret.rlike(VENDOR_PREFIX) | secret.rlike(MIXED_TOKEN)
    has_key_format = secret.rlike("[A-Za-z]") & (
        (col("match.kind") != "opaque") | is_token
    )
    return exploded.select(
        *("row", "doc_id", "owner", "repository", "place"),
        *("match.rule", "match.gap", "match.length", "match.is_candidate"),
        sha2(secret, 256).alias("secret_sha256"),
        secret.rlike(PLACEHOLDER).alias("is_placeholder"),
        (has_key_format & (_entropy(secret) >= MIN_BITS_PER_CHARACTER)).alias(
            "looks_random"
        ),
    )


def _rule_matches(rule_index: int, rule: Rule) -> Column:
    """Return a rule's matches in ``text``, each with its length and the preceding gap's length."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            secret.alias("secret"),
            (length(secret) >= rule.min_length).alias("is_candidate"),
        )

    text = col("text")
    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    match_structs = zip_with(matches, split(text, rule.pattern), build_match_struct)
    without_last_gap = F.filter(
        match_structs, lambda match: match["length"].isNotNull()
    )
    return when(text.rlike(rule.pattern), without_last_gap).otherwise(array())


def _with_offsets(matches: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` from a running sum of the contiguous gap and match lengths."""
    running_window = Window.partitionBy("row", "rule").orderBy("place")
    end = F.sum(col("gap") + col("length")).over(running_window).cast("int")
    with_end = matches.repartition("row").withColumn("end", end)
    return with_end.withColumn("start", col("end") - col("length"))


def _drop_covered_candidates(candidates: DataFrame) -> DataFrame:
    """Drop loose-rule candidates that are fully contained in an earlier candidate."""
    window = Window.partitionBy("row").orderBy("start", "rule")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = candidates.withColumn("reach", zeroifnull(max_previous_end))
    return with_previous_end.filter(_is_base_rule() | (col("end") > col("reach")))


def _is_base_rule() -> Column:
    return col("rule") < len(BASE_RULES)


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda character: 1 - length(replace(value, character)) / length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
