"""Column expressions shared by every report: periods, predicates and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import CURRENCY_PREFIX, MERCHANT_TOKEN, REDEMPTION_PRODUCTS

_MICROS_PER_DAY = 86_400_000_000


def resolve_as_of(as_of: date | datetime | str | None = None) -> date:
    """The reporting date: ``as_of`` itself, or today's UTC date when it is None.

    Jobs call this once per run and hand the result to every step, so all outputs
    of one run describe the same open month.
    """
    if as_of is None:
        return datetime.now(timezone.utc).date()
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(timezone.utc)
        return as_of.date()
    if isinstance(as_of, date):
        return as_of
    return date.fromisoformat(str(as_of)[:10])


def month_start(d: date) -> date:
    """First day of ``d``'s calendar month."""
    return d.replace(day=1)


def next_month_start(d: date) -> date:
    """First day of the calendar month after ``d``'s."""
    first = d.replace(day=1)
    return first.replace(year=first.year + 1, month=1) if first.month == 12 else first.replace(month=first.month + 1)


@dataclass(frozen=True)
class OpenMonth:
    """The calendar month of a reporting date, as the half-open range ``[start, end)``."""

    start: date
    end: date

    @classmethod
    def of(cls, as_of: date | datetime | str | None = None) -> OpenMonth:
        d = resolve_as_of(as_of)
        return cls(month_start(d), next_month_start(d))


def _is_ntz(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.TimestampNTZType)


def _instant(d: date, ntz: bool) -> Column:
    """Midnight UTC at the start of ``d``, typed like the column it is compared with."""
    text = f"{d.isoformat()} 00:00:00"
    if ntz:
        return F.lit(text).cast(T.TimestampNTZType())
    return F.lit(text + "Z").cast(T.TimestampType())


def in_month(df: DataFrame, column: str, month: OpenMonth) -> Column:
    """``column`` falls anywhere in ``month``, read in UTC.

    Written as a half-open range on the raw column, so Parquet receives it as
    ``PushedFilters`` and skips row groups outside the month; truncating the
    column first would hide the predicate from the scan.
    """
    c = F.col(column)
    ntz = _is_ntz(df, column)
    return (c >= _instant(month.start, ntz)) & (c < _instant(month.end, ntz))


def in_months(df: DataFrame, column: str, months: list[date]) -> Column:
    """``column`` falls in one of ``months`` (first days), read in UTC; neighbouring months make one pushed range."""
    found, ranges = F.lit(False), []
    for first in sorted(set(months)):
        if ranges and ranges[-1].end == first:
            ranges[-1] = OpenMonth(ranges[-1].start, next_month_start(first))
        else:
            ranges.append(OpenMonth.of(first))
    for i, period in enumerate(ranges):
        found = in_month(df, column, period) if i == 0 else found | in_month(df, column, period)
    return found


def utc_date(df: DataFrame, column: str) -> Column:
    """Calendar date of a timestamp column in UTC, whatever the session time zone."""
    c = F.col(column)
    if _is_ntz(df, column):
        return F.to_date(c)
    micros, day = F.unix_micros(c), F.lit(_MICROS_PER_DAY)
    # Whole-number division: a double can't hold the microseconds of far dates.
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def utc_month(df: DataFrame, column: str) -> Column:
    """First day of the UTC calendar month of a timestamp column."""
    return F.trunc(utc_date(df, column), "month")


def month_start_instant(month: Column) -> Column:
    """First instant (00:00 UTC on day 1) of a month given as a DATE."""
    return F.timestamp_micros(F.unix_date(month).cast("long") * F.lit(_MICROS_PER_DAY))


def day_start_instant(day: Column) -> Column:
    """First instant (00:00 UTC) of a DATE."""
    return month_start_instant(day)


def merchant_matches(merchant: Column | str, token: str = MERCHANT_TOKEN) -> Column:
    """The merchant, upper-cased by Unicode rules, contains ``token``; NULL merchants fail."""
    m = F.col(merchant) if isinstance(merchant, str) else merchant
    return F.coalesce(F.upper(m).contains(F.lit(token.upper())), F.lit(False))


def merchant_like(merchant: Column | str, pattern: str = f"%{MERCHANT_TOKEN}%") -> Column:
    """The upper-cased merchant matches a ``%``/``_`` wildcard pattern; NULL for a NULL merchant.

    Every other character of the pattern, a backslash included, matches itself.
    """
    m = F.col(merchant) if isinstance(merchant, str) else merchant
    return F.upper(m).like(pattern.replace("\\", "\\\\"))


def is_redemption(product: Column | str, products: tuple[str, ...] = REDEMPTION_PRODUCTS) -> Column:
    """The product is exactly one of the redemption products; never NULL.

    A bare ``isin`` is NULL for a NULL product, and a NULL test would drop the row
    from both classes; here a NULL product is spending.
    """
    p = F.col(product) if isinstance(product, str) else product
    return F.coalesce(p.isin(*products), F.lit(False))


def row_digest(df: DataFrame) -> Column:
    """A SHA-256 digest of all columns of ``df``: equal for exact repeats of a row, NULL being equal to NULL.

    Instants are taken as microseconds, because local time repeats an hour each autumn.
    """
    instants = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    values = [(F.unix_micros(c) if c in instants else F.col(c)).cast("string") for c in df.columns]
    return F.unhex(F.sha2(F.to_json(F.array(*values)), 256))


def accepted(flag: str = "accepted") -> Column:
    """The flag equals 1; NULL and every other value fail.

    A plain equality, so Parquet receives it as a pushed filter. It is NULL for a
    NULL flag, which ``where`` drops and ``when`` sends to its else branch.
    """
    return F.col(flag) == F.lit(1)


def money_label(value: Column | str, prefix: str = CURRENCY_PREFIX) -> Column:
    """Rupiah display label: ``Rp 1.50 B`` from one billion upwards, else ``Rp 1,234``.

    The threshold tests the signed, unrounded value, so negatives are never
    abbreviated. Rounding is half-even on the exact binary value. A NULL amount
    gives a NULL label.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast(T.DoubleType())
    billions = F.concat(
        F.lit(prefix), F.regexp_replace(F.format_number(v / F.lit(1e9), 2), ",", ""), F.lit(" B")
    )
    plain = F.concat(F.lit(prefix), F.format_number(v, 0))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v >= F.lit(1e9), billions).otherwise(plain)


def count_label(value: Column | str) -> Column:
    """Transaction count label: digits grouped by commas, then `` Trx``; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.format_number(v, 0), F.lit(" Trx"))
