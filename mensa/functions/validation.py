"""Validation rules for raw trade lines.

A raw trade is valid when it has an account, a zero-padded timestamp naming a
real calendar second and an integral amount in cents.  Each rule is a column
expression, so validation runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly "yyyy-MM-dd HH:mm:ss", every field zero-padded; \z anchors at the very end.
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An optional minus sign, digits, and optionally ".0".
AMOUNT_PATTERN = r"^-?[0-9]+(\.0)?\z"

# Reject reasons, in the order the rules are checked.
SHORT_LINE = "short_line"
NO_ACCOUNT = "no_account"
BAD_TS = "bad_ts"
BAD_AMOUNT = "bad_amount"
REJECT_REASONS = (SHORT_LINE, NO_ACCOUNT, BAD_TS, BAD_AMOUNT)


def parse_ts(ts: Column) -> Column:
    """Zone-less timestamp of a strictly formatted stamp, NULL when invalid.

    The pattern enforces the padding; the cast rejects impossible dates and
    times such as 31 November or hour 24.
    """
    return F.when(ts.rlike(TS_PATTERN), ts.try_cast("timestamp_ntz"))


def parse_amount_cents(amount: Column) -> Column:
    """Whole number of cents, NULL when the text is not an integral amount."""
    return F.when(
        amount.rlike(AMOUNT_PATTERN),
        F.substring_index(amount, ".", 1).try_cast("bigint"),
    )


def reject_reason(
    account_id: Column, ts: Column, amount_cents: Column, parsed: tuple[Column, Column] | None = None
) -> Column:
    """The first failed rule of a raw trade line, NULL for a valid line.

    ``parsed`` names the parsed time and amount where they are at hand; else they are parsed here.
    """
    parsed_ts, parsed_cents = parsed or (parse_ts(ts), parse_amount_cents(amount_cents))
    return (
        F.when(ts.isNull() | amount_cents.isNull(), F.lit(SHORT_LINE))
        .when(account_id.isNull(), F.lit(NO_ACCOUNT))
        .when(parsed_ts.isNull(), F.lit(BAD_TS))
        .when(parsed_cents.isNull(), F.lit(BAD_AMOUNT))
    )
