"""How a budget's spending is labelled, as Column expressions.

Two labellings exist. The alert job compares in-period spend with the limit and writes one of
three messages; the dashboard report compares all-time spend and shows one of three statuses.
The 90% threshold is compared in exact decimal arithmetic, never as a float, so 11.70 of 13.00
counts as approaching.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert messages written by the alert job, in the order they are tested.
EXCEEDED = "Budget exceeded!"
APPROACHING = "Budget limit approaching!"
UNDER_CONTROL = "Budget is under control."

# Statuses shown by the spending report.
STATUS_EXCEEDED = "Exceeded"
STATUS_APPROACHING = "Approaching"
STATUS_UNDER_CONTROL = "Under Control"

APPROACHING_RATIO = Decimal("0.9")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reaches_share(spent: Column, amount: Column, ratio: Decimal | Column) -> Column:
    """Whether spend reaches a share of the limit, to the last digit.

    Both sides get four decimals first; Spark would otherwise round the share to whole cents.
    """
    ratio = F.lit(ratio) if isinstance(ratio, Decimal) else ratio
    return spent.cast("decimal(38,4)") >= (amount.cast("decimal(20,2)") * ratio).cast("decimal(38,4)")


def alert_message(spent, amount, ratio: Decimal | Column = APPROACHING_RATIO) -> Column:
    """Message for in-period spend: exceeded at or over the limit, approaching at or over the ratio.

    A null limit is under control; a zero limit with zero spend is exceeded.
    """
    spent, amount = _col(spent), _col(amount)
    return (
        F.when(amount.isNull(), F.lit(UNDER_CONTROL))
        .when(spent >= amount, F.lit(EXCEEDED))
        .when(reaches_share(spent, amount, ratio), F.lit(APPROACHING))
        .otherwise(F.lit(UNDER_CONTROL))
    )


def report_status(spent, amount, ratio: Decimal = APPROACHING_RATIO) -> Column:
    """Status for all-time spend, decided before any null is filled: no spend is under control."""
    spent, amount = _col(spent), _col(amount)
    return (
        F.when(spent.isNull() | amount.isNull(), F.lit(STATUS_UNDER_CONTROL))
        .when(spent >= amount, F.lit(STATUS_EXCEEDED))
        .when(reaches_share(spent, amount, ratio), F.lit(STATUS_APPROACHING))
        .otherwise(F.lit(STATUS_UNDER_CONTROL))
    )


def notification_channel(preference) -> Column:
    """'email' when the stored preference says so (any case, surrounding spaces ignored), else 'console'."""
    pref = F.lower(F.trim(_col(preference)))
    return F.when(pref == "email", F.lit("email")).otherwise(F.lit("console"))
