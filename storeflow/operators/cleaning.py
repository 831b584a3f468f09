"""Customer cleaning: reject, repair and type raw customer rows.

Each rule is a column predicate. Instead of a chain of filters, every row is
tagged in one narrow projection with the first rule it fails, so the kept
rows, the quarantined rows and the per-rule audit all come from the same
single pass with no shuffle.

Two rule sets exist. ``plain`` reproduces the bronze layer's historic rules,
including their known defects (good pincodes overwritten from the address,
phones above 2^31 lost, placeholder addresses always rejected). ``fixed``
keeps good pincodes, lets placeholder addresses survive, and keeps pincode
and phone as normalised digit strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.columns import (
    NUMERIC_TEXT_PATTERN,
    exact_iso_date,
    is_true,
    last_address_piece,
    lenient_int,
)

PLACEHOLDER_ADDRESS = "sampleaddress1"
DEFAULT_JOINING_DATE = "2021-01-01"
RAW_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "address",
    "pincode",
    "phone_number",
    "customer_joining_date",
]

# Reject reasons of the plain rules, in the order they are checked.
PLAIN_RULES = [
    "bad_id",
    "missing_name",
    "digit_in_name",
    "no_address_or_pincode",
    "numeric_address_no_pincode",
    "no_trailing_code",
]

# Reject reasons of the fixed rules, in the order they are checked.
FIXED_RULES = [
    "bad_id",
    "missing_name",
    "digit_in_name",
    "no_address_or_pincode",
    "numeric_address_no_pincode",
    "no_valid_pincode",
]


def _first_failed(checks: list[tuple[str, Column]]) -> Column:
    """NULL when every check passes, else the name of the first failing one."""
    expr = None
    for name, passes in checks:
        fails = ~is_true(passes)
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def require_castable(customer_id="customer_id") -> Column:
    """The id reads as a 32-bit integer, leniently (``'12.0'`` is 12)."""
    return lenient_int(customer_id).isNotNull()


def require_not_null(*columns: str) -> Column:
    """Every listed column is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def reject_pattern(pattern: str, *columns: str) -> Column:
    """No listed column matches ``pattern``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.col(c).rlike(pattern)
    return cond


def require_any(*columns: str) -> Column:
    """At least one listed column is present."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return cond


def reject_unrepairable(address="address", pincode="pincode") -> Column:
    """Not an address that is only a number while the pincode is missing."""
    numeric = is_true(F.col(address).rlike(NUMERIC_TEXT_PATTERN))
    return ~(numeric & F.col(pincode).isNull())


def replace_placeholder(address: str, pincode_present: Column) -> Column:
    """A purely numeric address becomes the placeholder when the pincode is usable."""
    original = F.col(address)
    numeric = is_true(original.rlike(NUMERIC_TEXT_PATTERN))
    return F.when(pincode_present & numeric, F.lit(PLACEHOLDER_ADDRESS)).otherwise(original)


def require_trailing_code(address: Column) -> Column:
    """The last comma, blank or hyphen separated piece of the address reads as an integer."""
    return lenient_int(last_address_piece(address)).isNotNull()


def repair_pincode(pincode="pincode", token: Column | None = None) -> Column:
    """The address code replaces a pincode that is missing, not an integer, or not 6 characters."""
    pin = F.col(pincode)
    return F.when(pin.isNull() | lenient_int(pin).isNull() | (F.length(pin) != 6), token).otherwise(pin)


def repair_phone(phone="phone_number") -> Column:
    """Ten zeros replace a phone that is not a 32-bit integer or not 10 characters."""
    p = F.col(phone)
    return F.when(lenient_int(p).isNull() | (F.length(p) != 10), F.lit("0000000000")).otherwise(p)


def default_date(c="customer_joining_date", default: str = DEFAULT_JOINING_DATE) -> Column:
    """The date when the text is exactly a valid ``yyyy-MM-dd``, else ``default``."""
    return F.coalesce(exact_iso_date(c), F.lit(default).cast("date"))


def _common_checks() -> list[tuple[str, Column]]:
    return [
        ("bad_id", require_castable("customer_id")),
        ("missing_name", require_not_null("first_name", "last_name")),
        ("digit_in_name", reject_pattern("[0-9]", "first_name", "last_name")),
        ("no_address_or_pincode", require_any("address", "pincode")),
        ("numeric_address_no_pincode", reject_unrepairable("address", "pincode")),
    ]


def tag_plain(raw: DataFrame) -> DataFrame:
    """Raw customers with ``reason`` (first failed plain rule) and repaired values.

    Adds ``_address`` (after the placeholder repair), ``_pincode``, ``_phone``
    and ``_joined`` as the typed values a kept row will carry.
    """
    repaired_address = replace_placeholder("address", lenient_int("pincode").isNotNull())
    token = last_address_piece(repaired_address)
    checks = _common_checks() + [("no_trailing_code", require_trailing_code(repaired_address))]
    return raw.select(
        *RAW_COLUMNS,
        _first_failed(checks).alias("reason"),
        repaired_address.alias("_address"),
        lenient_int(repair_pincode("pincode", token)).alias("_pincode"),
        lenient_int(repair_phone("phone_number")).alias("_phone"),
        default_date("customer_joining_date").alias("_joined"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Kept customers under the plain rules, typed to the seven cleaned columns."""
    return select_kept_plain(tag_plain(raw))


def select_kept_plain(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reason").isNull()).select(
        lenient_int("customer_id").alias("customer_id"),
        "first_name",
        "last_name",
        F.col("_address").alias("address"),
        F.col("_pincode").alias("pincode"),
        F.col("_phone").alias("phone_number"),
        F.col("_joined").alias("customer_joining_date"),
    )


def select_rejected(tagged: DataFrame) -> DataFrame:
    """Rejected rows: the seven raw columns unchanged plus the reason."""
    return tagged.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def customer_rejects(raw: DataFrame) -> DataFrame:
    """Raw customers the plain rules drop, with the first rule each failed."""
    return select_rejected(tag_plain(raw))


def normalised_pincode(c) -> Column:
    """Six-digit pincode text, after trimming and removing a trailing ``.0``; else NULL."""
    text = F.regexp_replace(F.trim(c), r"\.0*$", "")
    return F.when(text.rlike(r"^[0-9]{6}$"), text)


def normalised_phone(c) -> Column:
    """Ten-digit phone text with country or trunk prefix removed; else NULL."""
    text = F.regexp_replace(F.regexp_replace(F.trim(c), r"\.0$", ""), r"[\s-]", "")
    text = (
        F.when(text.startswith("+91"), F.substring(text, 4, 1 << 20))
        .when(text.rlike(r"^91[0-9]{10}$"), F.substring(text, 3, 1 << 20))
        .when(text.rlike(r"^0[0-9]{10}$"), F.substring(text, 2, 1 << 20))
        .otherwise(text)
    )
    return F.when(text.rlike(r"^[0-9]{10}$"), text)


def tag_fixed(raw: DataFrame) -> DataFrame:
    """Raw customers with ``reason`` under the fixed rules and the repaired values."""
    pin = normalised_pincode(F.col("pincode"))
    code_text = last_address_piece(F.col("address"))
    code = F.when(code_text.rlike(r"^[0-9]{6}$"), code_text)
    final_pin = F.coalesce(pin, code)
    checks = _common_checks() + [("no_valid_pincode", final_pin.isNotNull())]
    return raw.select(
        *RAW_COLUMNS,
        _first_failed(checks).alias("reason"),
        replace_placeholder("address", pin.isNotNull()).alias("_address"),
        final_pin.alias("_pincode"),
        normalised_phone(F.col("phone_number")).alias("_phone"),
        default_date("customer_joining_date").alias("_joined"),
    )


def select_kept_fixed(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reason").isNull()).select(
        lenient_int("customer_id").alias("customer_id"),
        "first_name",
        "last_name",
        F.col("_address").alias("address"),
        F.col("_pincode").alias("pincode"),
        F.col("_phone").alias("phone_number"),
        F.col("_joined").alias("customer_joining_date"),
    )


def clean_customers_fixed(raw: DataFrame) -> DataFrame:
    """Kept customers under the fixed rules; pincode and phone as digit strings."""
    return select_kept_fixed(tag_fixed(raw))


def rule_row_counts(tagged: DataFrame, rules: list[str] = PLAIN_RULES) -> DataFrame:
    """Rows present before cleaning, after each rule, and kept, from one aggregation.

    One pass computes every count with ``count_if``; ``stack`` then turns the
    single result row into one row per stage. No window or shuffle of the
    input is needed beyond the final single-row aggregate.
    """
    reason = F.col("reason")
    aggs = [F.count(F.lit(1)).alias("n_input")]
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(reason == rule).alias(f"d{i}"))
    counts = tagged.agg(*aggs)
    stages = ["input", *rules, "kept"]
    parts = []
    dropped_so_far = "0"
    for i, stage in enumerate(stages):
        if stage == "input" or stage == "kept":
            dropped = "0L"
        else:
            dropped = f"d{i - 1}"
            dropped_so_far = f"{dropped_so_far} + d{i - 1}"
        parts.append(f"'{stage}', {i}, n_input - ({dropped_so_far}), {dropped}")
    stacked = counts.selectExpr(
        f"stack({len(stages)}, {', '.join(parts)}) as (stage, stage_order, rows_after, rows_dropped)"
    )
    return stacked.select(
        "stage",
        F.col("stage_order").cast("int"),
        F.col("rows_after").cast("bigint"),
        F.col("rows_dropped").cast("bigint"),
    )
