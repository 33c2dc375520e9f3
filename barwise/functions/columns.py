"""Scalar column helpers: strict date parsing, NaN handling, labels and exact money maths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.schemas import MONEY

# Trading-day pattern the vendors and the logs use.
ISO_DATE_PATTERN = "yyyy-MM-dd"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Parse text that is exactly a ``yyyy-MM-dd`` calendar date; anything else is null.

    No trimming: surrounding spaces, other separators, day-first forms and
    impossible days such as 2021-02-30 all give null.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_SHAPE), F.try_to_date(c, ISO_DATE_PATTERN))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def nan_to_null(c) -> Column:
    """NaN becomes null, so comparisons behave like missing values (NaN > 0 is true in Spark)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def direction_label(change) -> Column:
    """'up' when the intraday change is positive; flat and missing are 'down'."""
    return F.when(_col(change) > 0, F.lit("up")).otherwise(F.lit("down"))


def advice_label(direction) -> Column:
    """'buy' for an up day, otherwise 'sell'; the feature build never advises 'hold'."""
    return F.when(_col(direction) == "up", F.lit("buy")).otherwise(F.lit("sell"))


# Signal labels of classification models: German labels as written by older logs, in English.
SIGNAL_TRANSLATIONS = {"kaufen": "buy", "verkaufen": "sell", "halten": "hold"}
SIGNAL_LABELS = ("buy", "sell", "hold")


def normalize_signal(c) -> Column:
    """Trim and lower-case a signal, translate German labels; anything else is null."""
    s = F.lower(F.trim(_col(c)))
    out = F.when(s.isin(*SIGNAL_LABELS), s)
    for german, english in SIGNAL_TRANSLATIONS.items():
        out = out.when(s == german, F.lit(english))
    return out


def to_money(c) -> Column:
    """A price or amount as decimal(18,4), the broker's money type."""
    return _col(c).cast(MONEY)


def floor_div(a, b) -> Column:
    """Exact ``floor(a / b)`` of two decimals as a long, for ``a >= 0`` and ``b > 0``.

    SQL's integral division of decimals is exact, unlike ``floor(a / b)``,
    whose quotient is first rounded to a few decimal places. Other inputs give null.
    """
    a, b = _col(a), _col(b)
    return F.when((a >= 0) & (b > 0), F.call_function("div", a, b))


def iso_date_strict(c) -> Column:
    """Like :func:`iso_date`, but a value that is not a ``yyyy-MM-dd`` date fails the query, naming it.

    Nulls stay null. The check runs inside the query, so nothing is collected to find bad rows.
    """
    c = _col(c)
    parsed = iso_date(c)
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: '"), c, F.lit("'")))
    )
