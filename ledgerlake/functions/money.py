"""Money expressions. Amounts are decimal(18,2); rounding is half up on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"
# Rates are held as doubles; for exact division they are read as decimals with 12 places.
RATE_DECIMAL = "decimal(24,12)"


def to_money(col: Column) -> Column:
    """A value as decimal(18,2), rounded half up."""
    return col.cast(MONEY)


def monthly_emi(principal: Column, apr_pct: Column, term_months: Column) -> Column:
    """round(principal x (1 + apr/100) / term, 2), half up, computed in decimals.

    APR is charged once whatever the term (the lender's flat-rate instalment).
    A null or non-positive term gives null.
    """
    p = principal.cast(MONEY)
    a = apr_pct.cast("decimal(16,8)")
    t = term_months.cast("decimal(10,0)")
    exact = F.try_divide(p * (F.lit(100).cast("decimal(3,0)") + a), t * F.lit(100).cast("decimal(3,0)"))
    return F.when(term_months > 0, F.round(exact, 2)).cast(MONEY)


def convert_to_usd(amount: Column, units_per_usd: Column) -> Column:
    """Amount in local currency over units per USD, rounded half up to cents; null for a null or zero rate.

    Dividing decimals costs more than all else that is done to a payment. A quotient in
    doubles is off by less than a thousandth of a cent for the rates and amounts let through here, so
    the exact division is left to what lies closer than that to half a cent.
    """
    money, rate = amount.cast(MONEY), units_per_usd.try_cast(RATE_DECIMAL)
    exact = F.round(F.try_divide(money, F.when(rate != 0, rate)), 2).cast(MONEY)
    units = units_per_usd.cast("double")
    cents = F.try_divide(money.cast("double") * 100, units)
    clear = units.between(0.5, 1e9) & (F.abs(cents) < 5e8) & (F.abs(cents - F.rint(cents)) < 0.499)
    nearest = F.rint(cents).cast("bigint").cast("decimal(15,0)") * F.lit("0.01").cast("decimal(2,2)")
    return F.when(clear, nearest.cast(MONEY)).otherwise(exact)


def money_sum(col: Column) -> Column:
    """A sum kept as decimal(18,2)."""
    return F.sum(col).cast(MONEY)
