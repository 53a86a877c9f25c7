"""Exact money arithmetic.

Amounts arrive as doubles with two decimals. They are turned into whole
cents (``long``) once, summed and compared as integers, and turned into
``decimal(18,2)`` only for output. Integer sums are exact whatever order the
partitions combine in, and stay inside whole-stage code generation, where
decimal sums wider than 18 digits fall back to big-decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
WIDE_MONEY = DecimalType(28, 2)
ONE_CENT = Decimal("0.01")


def to_cents(amount: Column) -> Column:
    """Nearest whole cent of a double amount, as a ``long``; NULL stays NULL."""
    return F.round(amount * 100).cast("long")


def cents_to_money(cents: Column, money_type: DecimalType = MONEY) -> Column:
    """``long`` cents back to an exact decimal with two places."""
    return (cents.cast(DecimalType(money_type.precision, 0)) * F.lit(ONE_CENT)).cast(money_type)


def money_to_cents(amount: Column) -> Column:
    """A two-place decimal (or double) amount as whole cents."""
    return F.round(amount * 100).cast("long")


def cents_sql(amount: str) -> str:
    """``to_cents`` as SQL text."""
    return f"CAST(round({amount} * 100) AS BIGINT)"


def money_sql(cents: str) -> str:
    """``cents_to_money`` as SQL text."""
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))"
