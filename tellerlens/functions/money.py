"""Monetary sums, means and rounding that are independent of row order.

The last digits of a floating-point sum vary with partitioning, which is enough to change a rounded
cent or a tie in a ranking. Decimal sums are exact, but are slow and cannot represent NaN or
Infinity. Each amount is therefore split into whole units and millionths. Both are integers, which
doubles add exactly. The parts are aggregated separately through every rollup, combined as a
decimal, and only then cast to double.

The result is exact for amounts with up to six decimal places, provided neither sum exceeds 2**53
(9e15). More decimal places, larger sums and non-finite values follow ordinary floating-point
arithmetic.

Arguments of type `str` are Spark SQL expressions, usually a column name.
"""

from decimal import Decimal
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, format_number, rint, when

_DECIMAL = "DECIMAL(22, 6)"

# Slightly above machine epsilon, the relative spacing between adjacent doubles.
_DOUBLE_EPSILON = "2.3e-16"


class ExactAmount(NamedTuple):
    """SQL expressions for an amount's units and millionths. Both are null for a null amount."""

    units: str
    millionths: str

    @classmethod
    def of(cls, amount: str) -> Self:
        """Split a double's decimal string representation into units and millionths.

        Whole-cent amounts take a fast path that skips the string conversion.
        """
        value = f"DOUBLE({amount})"
        fraction = f"nanvl({value} - rint({value}), 0D)"
        decimal_value = f"try_cast({value} AS {_DECIMAL})"
        millionths = f"""
            CASE WHEN rint({value} * 100) / 100 = {value} THEN rint({fraction} * 100) * 1e4
                 WHEN DOUBLE({decimal_value}) = {value}
                      THEN DOUBLE(({decimal_value} - try_cast(rint({value}) AS BIGINT)) * 1000000)
                 ELSE {fraction} * 1e6 END"""
        return cls(f"rint({value})", millionths)

    def times(self, count: str) -> Self:
        return ExactAmount(*(f"({part}) * ({count})" for part in self))

    def plus(self, other: Self) -> Self:
        return ExactAmount(
            *(f"({lhs}) + ({rhs})" for lhs, rhs in zip(self, other, strict=True))
        )

    def summed(self, over: str | None = None) -> Self:
        """Sum the non-null amounts, as an aggregate or over the SQL window spec `over`."""
        window = "" if over is None else f" OVER ({over})"
        return ExactAmount(*(f"sum({part}){window}" for part in self))

    def named(self, aliases: Self) -> list[Column]:
        """Return both parts as columns, so later steps can reference the amount as `aliases`."""
        return [
            expr(part).alias(name) for part, name in zip(self, aliases, strict=True)
        ]

    def value(self) -> str:
        """Return a SQL expression for the double nearest to the amount."""
        return f"coalesce(DOUBLE({self._decimal()}), {self._inexact()})"

    def mean(self, count: str) -> str:
        """Divide by `count`, giving a double that rounds to the same cent as the exact mean.

        Floating-point division is off by at most the last digit, which only matters near a
        half-cent boundary. In that case the decimal quotient determines whether the result is
        on, just above or just below the boundary.
        """
        approx = (
            f"try_divide(({self.units}) * 1e6 + ({self.millionths}), ({count}) * 1e6)"
        )
        at_half_cent = f"abs(abs({approx} * 100 % 1) - 0.5) <= abs({approx}) * 400 * {_DOUBLE_EPSILON}"
        quotient = f"try_divide({self._decimal()}, BIGINT({count}))"
        midpoint = f"round({quotient}, 3)"
        adjusted = f"DOUBLE({midpoint}) + signum({quotient} - {midpoint}) * abs({approx}) * {_DOUBLE_EPSILON}"
        return f"""coalesce(
            IF({at_half_cent}, {adjusted}, NULL),
            IF(abs({approx}) < double('Infinity'), {approx}, NULL),
            try_divide({self._inexact()}, {count}))"""

    def _decimal(self) -> str:
        """Combine the parts as a decimal; null if non-finite, too large or beyond six decimals."""
        integral = f"IF(({self.millionths}) = rint({self.millionths}), {self.millionths}, NULL)"
        total = f"try_cast({self.units} AS BIGINT) + try_cast({integral} AS BIGINT) * 0.000001"
        return f"try_cast({total} AS {_DECIMAL})"

    def _inexact(self) -> str:
        return f"({self.units}) + ({self.millionths}) / 1e6"


def exact_sum(amount: str) -> Column:
    """Return the aggregate sum of the non-null amounts, or null if there are none."""
    return expr(ExactAmount.of(amount).summed().value())


def to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero.

    Spark converts a double to a string to round it, so whole-cent amounts skip the rounding.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    return when(rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )


def _apply_decimal_op(
    left: str, operator: str, right: str, types: tuple[str, str]
) -> Column:
    """Apply `operator` in decimal and round to cents, using doubles for values that do not fit."""
    exact = f"try_cast({left} AS {types[0]}) {operator} try_cast({right} AS {types[1]})"
    return expr(
        f"coalesce(CAST(round({exact}, 2) AS DOUBLE), ({left}) {operator} ({right}))"
    )


def difference_to_cents(amount: str, baseline: str) -> Column:
    return _apply_decimal_op(
        amount, "-", baseline, ("DECIMAL(37, 18)", "DECIMAL(37, 18)")
    )


def product_to_cents(amount: str, factor: Decimal) -> Column:
    return _apply_decimal_op(
        amount, "*", f"{factor:f}", ("DECIMAL(24, 6)", "DECIMAL(13, 8)")
    )


def format_money(amount: Column | str) -> Column:
    """Format an amount like '-1,234.50' regardless of locale, using half-even rounding."""
    return format_number(bround(amount, 2), 2)
