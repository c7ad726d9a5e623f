"""Scalar expressions.

Everything here is a built-in Catalyst expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: a date, ``T`` or a space, a time of day, an
# optional fraction of 1-6 digits and an optional ``Z`` or +-HH:mm offset.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)

# Money is summed as a decimal and rounded once, so sums do not depend on the
# order in which partial sums are combined.
MONEY_TYPE = "decimal(38,12)"
# With a ten-digit quantity, products of prices of this type are exact.
PRICE_TYPE = "decimal(27,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text) -> Column:
    """Parse event-time text to a timestamp; anything else gives null.

    Text without an offset is UTC (the session zone is pinned to UTC).
    Impossible dates such as February 30 give null through ``try_cast``.
    """
    text = _col(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def day_of(ts) -> Column:
    """Calendar day of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(ts))


def money(amount) -> Column:
    """An amount as an exact decimal; null beyond 26 digits before the point."""
    return _col(amount).try_cast(MONEY_TYPE)


def cents(exact) -> Column:
    """An exact decimal rounded half away from zero to cents, as a double."""
    return F.round(_col(exact), 2).cast("double")


def money_sum(amount) -> Column:
    """The exact sum of amounts, rounded to cents once.

    If an amount or the sum is too large for a decimal, the sum is taken in
    floating point, so no amount is left out and none stops the job.
    """
    amount = _col(amount)
    inexact = F.count_if(amount.isNotNull() & money(amount).isNull()) > 0
    return F.when(inexact, F.sum(amount)).otherwise(F.coalesce(cents(F.try_sum(money(amount))), F.sum(amount)))


def round_money(value) -> Column:
    """Round to cents, halves away from zero, on the exact decimal value."""
    return cents(money(value))


def line_total(quantity, price) -> Column:
    """quantity x price rounded half away from zero to cents, computed exactly.

    From 15 digits before the point on, a price has no cents left to round.
    """
    exact = _col(quantity).cast("decimal(10,0)") * _col(price).try_cast(PRICE_TYPE)
    return F.coalesce(cents(exact), _col(quantity) * _col(price))


def is_failed(status) -> Column:
    """True only when the status is exactly ``failed``; null gives false."""
    return _col(status).eqNullSafe(F.lit("failed"))


def order_revenue(failed, amount) -> Column:
    """The order amount, or 0.0 for a failed payment."""
    return F.when(~_col(failed), _col(amount)).otherwise(F.lit(0.0))


def success_flag(failed) -> Column:
    return F.when(~_col(failed), F.lit(1)).otherwise(F.lit(0))


def zero_fill(c, zero=0) -> Column:
    """Turn a metric that a left join left null into zero."""
    return F.coalesce(_col(c), F.lit(zero))


def conversion_rate(numerator, denominator) -> Column:
    """100 x n / d rounded half up to 2 decimals; null n counts as 0; d = 0 gives null.

    Computed on integers, ``(n * 20000 + d) div (2 * d)`` hundredths, so no
    floating-point rounding can move a value across a half.
    """
    n = F.coalesce(_col(numerator).cast("long"), F.lit(0))
    d = _col(denominator).cast("long")
    hundredths = F.call_function("div", n * 20000 + d, F.nullif(d * 2, F.lit(0)))
    return hundredths.cast("double") / 100.0


def processed_at(run_time: _dt.datetime | None = None) -> Column:
    """The refresh run time as ISO-8601 text."""
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(run_time.isoformat())
