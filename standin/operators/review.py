"""Disclosure review of a profile: audits and pattern scans that return offending rows.

An empty result from every check means the profile may be released;
``assert_no_findings`` turns findings into an error for a release gate.
All checks are filters and projections over the profile (plus one
aggregation for the field summaries), so they run in one pass each.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.operators.common import broadcast_if_small, row_positions
from standin.schema import RELATIONSHIP

RARE_WEIGHT = 100
MIN_VALUE_LENGTH = 5


def _not_relationship(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("value_type") != F.lit(RELATIONSHIP))


# --------------------------------------------------------------------------- audits of profile rows


def audit_counts(profile: DataFrame, threshold: int = 5, rounding: int = 5) -> DataFrame:
    """Rows (other than RELATIONSHIP) whose weight is below ``threshold`` or not a multiple of ``rounding``."""
    w = F.col("weight")
    bad = w.isNotNull() & ((w < F.lit(threshold)) | (F.pmod(w, F.lit(float(rounding))) != F.lit(0.0)))
    return _not_relationship(profile).where(bad)


def forbidden_names(specs: DataFrame, key_fields: Iterable[str]) -> DataFrame:
    """Every excluded field of any table spec, except the key fields (audited separately)."""
    names = specs.select(F.explode("excluded_fields").alias("field_name")).distinct()
    return names.where(~F.col("field_name").isin(list(key_fields)))


def audit_forbidden_fields(profile: DataFrame, specs: DataFrame, key_fields: Iterable[str]) -> DataFrame:
    """Profile rows, of any kind, for fields that must never be profiled."""
    names = broadcast_if_small(forbidden_names(specs, key_fields))
    return profile.join(names, "field_name", "left_semi").select(*profile.columns)


def key_field_rule(key_fields: Sequence[str]) -> Column:
    """The first broken rule of a key-field row, or NULL if it passes."""
    has_value = F.col("value_date").isNotNull() | F.col("value_string_array").isNotNull() | F.col("weight_array").isNotNull()
    bad_link = F.col("value_string").isNull() | ~F.col("value_string").isin(list(key_fields))
    return (
        F.when(F.col("value_type") != F.lit(RELATIONSHIP), F.lit("not_relationship"))
        .when(has_value, F.lit("has_value"))
        .when(bad_link, F.lit("bad_link"))
    )


def audit_key_fields(profile: DataFrame, key_fields: Sequence[str]) -> DataFrame:
    """Key-field rows that are not a relationship row carrying only a child count, with the rule broken."""
    keyed = profile.where(F.col("field_name").isin(list(key_fields)))
    return keyed.withColumn("rule", key_field_rule(key_fields)).where(F.col("rule").isNotNull())


# --------------------------------------------------------------------------- field summaries


def field_cardinality(profile: DataFrame, rare_weight: float = RARE_WEIGHT) -> DataFrame:
    """Per (table, field, kind): value rows, rare rows, total weight and distinct values (NULL included)."""
    value = F.struct("value_string", "value_numeric", "value_date", "value_string_array")
    return _not_relationship(profile).groupBy("table_name", "field_name", "value_type").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("weight") < F.lit(rare_weight)).alias("n_rare"),
        F.sum("weight").alias("total_weight"),
        F.count_distinct(value).alias("n_distinct_values"),
    )


def rank_identifier_risk(cardinality: DataFrame) -> DataFrame:
    """Fields ordered by records per value, lowest first (NULLs last); a ratio near 1 looks like an identifier.

    The rank is a global position computed from per-partition counts, not a
    single-partition window.
    """
    ratio = cardinality.withColumn("records_to_values", F.try_divide(F.col("total_weight"), F.col("n_values").cast("double")))
    order = [
        F.col("records_to_values").asc_nulls_last(),
        F.col("table_name").asc(),
        F.col("field_name").asc(),
        F.col("value_type").asc(),
    ]
    ranked = row_positions(ratio.select("table_name", "field_name", "value_type", "records_to_values"), order)
    return ranked.select(
        "table_name", "field_name", "value_type", "records_to_values", (F.col("_pos") + 1).cast("int").alias("rank")
    ).orderBy("rank")


# --------------------------------------------------------------------------- value rendering


def plain_number_text(x: Column) -> Column:
    """A double as plain decimal text: shortest round-trip digits, no exponent, '.0' for whole numbers."""
    s = x.cast("string")
    neg = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mant = F.substring_index(body, "E", 1)
    exp = F.coalesce(F.when(body.contains("E"), F.substring_index(body, "E", -1).cast("int")), F.lit(0))
    digits = F.regexp_replace(mant, r"\.", "")
    point = F.length(F.substring_index(mant, ".", 1)) + exp
    n = F.length(digits)
    int_part = (
        F.when(point <= 0, F.lit("0"))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(digits.substr(F.lit(1), point))
    )
    frac_raw = (
        F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.lit(""))
        .otherwise(digits.substr(point + 1, n))
    )
    frac = F.regexp_replace(frac_raw, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    plain = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), int_part, F.lit("."), frac)
    return F.when(body.contains("E"), plain).otherwise(s)


def rare_long_values(
    profile: DataFrame,
    min_length: int = MIN_VALUE_LENGTH,
    rare_weight: float = RARE_WEIGHT,
    materialise: bool = True,
) -> DataFrame:
    """Every profiled value rendered as text, kept when longer than ``min_length`` and weight below ``rare_weight``.

    A row gives one candidate per element of its string array (one if the
    array is NULL or empty). The value is the first of: the string, the
    element, the number as plain decimal text, the date as yyyy-MM-dd.

    The candidates (a subset of a profile, so small) are checkpointed by
    default: the scans test each value many times, and without a boundary
    the optimizer would inline the rendering into every test.
    """
    exploded = _not_relationship(profile).select(
        "table_name", "field_name", "value_type", "value_string", "value_numeric", "value_date", "weight",
        F.explode_outer("value_string_array").alias("_element"),
    )
    value = F.coalesce(
        F.col("value_string"),
        F.col("_element"),
        plain_number_text(F.col("value_numeric")),
        F.date_format(F.col("value_date"), "yyyy-MM-dd"),
    )
    rendered = exploded.select(
        "table_name", "field_name", "value_type", value.alias("value"), "weight",
        F.char_length(value).cast("int").alias("value_length"),
    )
    out = rendered.where((F.col("value_length") > F.lit(min_length)) & (F.col("weight") < F.lit(rare_weight)))
    return out.checkpoint(eager=True) if materialise else out


def length_outliers(candidates: DataFrame) -> DataFrame:
    """Candidates with their field's median (lower), mean, min and max length, furthest from the median first."""
    keys = ["table_name", "field_name", "value_type"]
    stats = candidates.groupBy(*keys).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value_length)").cast("int").alias("median_length"),
        F.avg("value_length").alias("mean_length"),
        F.min("value_length").cast("int").alias("min_length"),
        F.max("value_length").cast("int").alias("max_length"),
    )
    stats = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "median_length", "mean_length", "min_length", "max_length")
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    joined = candidates.join(broadcast_if_small(stats), cond)
    out = joined.select(*keys, "value", "weight", "value_length", "median_length", "mean_length", "min_length", "max_length")
    return out.orderBy(F.abs(F.col("value_length") - F.col("median_length")).desc(), F.col("weight").asc())


# --------------------------------------------------------------------------- pattern scans over candidates


def valid_check_digit_number(v: Column) -> Column:
    """True for 10-digit text passing the public modulus-11 check (weights 10 down to 2).

    Digits are read as character codes behind the shape test, so text that is
    not ten digits never reaches the arithmetic.
    """

    def digit(i: int) -> Column:
        return F.ascii(F.substring(v, i, 1)) - F.lit(48)

    total = None
    for i in range(1, 10):
        term = digit(i) * F.lit(11 - i)
        total = term if total is None else total + term
    c = F.lit(11) - F.pmod(total, F.lit(11))
    check = F.when(c == 11, F.lit(0)).otherwise(c)
    return F.when(v.rlike(r"\A[0-9]{10}\z"), (check != 10) & (check == digit(10))).otherwise(F.lit(False))


def scan_check_digits(candidates: DataFrame) -> DataFrame:
    """Candidates that are valid 10-digit patient numbers."""
    return candidates.where(F.coalesce(valid_check_digit_number(F.col("value")), F.lit(False)))


# Contact-detail shapes, searched after all white space is removed.
EMAIL_PATTERN = r"[A-Za-z0-9._-]+@[A-Za-z0-9._-]+\.[A-Za-z]{2,}"
POSTCODE_PATTERN = (
    r"(?i)(GIR0AA|([A-Z][0-9]{1,2}|[A-Z][A-HJ-Y][0-9]{1,2}|[A-Z][0-9][A-Z]|[A-Z][A-HJ-Y][0-9][A-Z]?)[0-9][A-Z]{2})"
)
PHONE_PATTERN = r"^((0|\+44)[0-9]{10}|\(0[0-9]{2}\)[0-9]{8}|\(0[0-9]{3}\)[0-9]{7}|\(0[0-9]{4}\)[0-9]{6})(#[0-9]{3,4})?$"
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def scan_contact_details(candidates: DataFrame, postcode_exempt: Sequence[str] = ()) -> DataFrame:
    """Candidates that look like an email, a UK postcode or a UK phone number, one row per kind found."""
    squeezed = F.regexp_replace(F.col("value"), WHITESPACE_CLASS, "")
    kinds = F.array(
        F.when(squeezed.rlike(EMAIL_PATTERN), F.lit("email")),
        F.when(squeezed.rlike(POSTCODE_PATTERN) & ~F.col("field_name").isin(list(postcode_exempt)), F.lit("postcode")),
        F.when((F.col("value_length") > 10) & squeezed.rlike(PHONE_PATTERN), F.lit("phone")),
    )
    found = candidates.withColumn("_kinds", F.filter(kinds, lambda k: k.isNotNull()))
    return found.where(F.size("_kinds") > 0).select(*candidates.columns, F.explode("_kinds").alias("kind"))


def scan_word_values(candidates: DataFrame) -> DataFrame:
    """Candidates made only of six or more ASCII letters, which may be names."""
    return candidates.where(F.col("value").rlike(r"\A[A-Za-z]{6,}\z"))


def _trimmed(v: Column) -> Column:
    return F.regexp_replace(v, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def _no_spaces(v: Column) -> Column:
    return F.regexp_replace(v, WHITESPACE_CLASS, "")


def has_inner_whitespace(v: Column) -> Column:
    """True when white space remains inside the value after trimming its ends."""
    return _trimmed(v) != _no_spaces(v)


def scan_inner_whitespace(candidates: DataFrame) -> DataFrame:
    """Candidates that still hold white space after trimming, lowest weight first."""
    trimmed = _trimmed(F.col("value"))
    no_spaces = _no_spaces(F.col("value"))
    out = candidates.select("table_name", "field_name", "value", "weight", trimmed.alias("trimmed"), no_spaces.alias("no_spaces"))
    return out.where(F.col("trimmed") != F.col("no_spaces")).orderBy("weight")


# --------------------------------------------------------------------------- the whole review


def review_profile(
    profile: DataFrame,
    specs: DataFrame,
    key_fields: Sequence[str],
    postcode_exempt: Sequence[str] = (),
    threshold: int = 5,
    rounding: int = 5,
) -> DataFrame:
    """Every check over a profile, one finding per offending row (audits) or candidate (scans) and rule."""
    cols = ["table_name", "field_name", "value_type", "rule", "value_text", "weight"]

    def audit(df: DataFrame, rule: Column) -> DataFrame:
        return df.select("table_name", "field_name", "value_type", rule.alias("rule"), F.lit(None).cast("string").alias("value_text"), "weight")

    def scan(df: DataFrame, rule: Column) -> DataFrame:
        return df.select("table_name", "field_name", "value_type", rule.alias("rule"), F.col("value").alias("value_text"), "weight")

    candidates = rare_long_values(profile)
    ws = candidates.where(has_inner_whitespace(F.col("value")))
    parts = [
        audit(audit_counts(profile, threshold, rounding), F.lit("counts")),
        audit(audit_forbidden_fields(profile, specs, key_fields), F.lit("forbidden_field")),
        audit(audit_key_fields(profile, key_fields), F.lit("key_field")),
        scan(scan_check_digits(candidates), F.lit("check_digit")),
        scan(scan_contact_details(candidates, postcode_exempt), F.col("kind")),
        scan(scan_word_values(candidates), F.lit("word_value")),
        scan(ws, F.lit("inner_whitespace")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


class ReleaseBlocked(RuntimeError):
    """The review found rows that must not be released."""


def assert_no_findings(findings: DataFrame) -> None:
    """Raise ``ReleaseBlocked`` if the review returned any finding."""
    if not findings.isEmpty():
        raise ReleaseBlocked(f"review found {findings.count()} offending rows")

