"""Row-level measures of one observation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def net_revenue(price: Column | str = "price", discount: Column | str = "discount", units: Column | str = "units_sold") -> Column:
    """price * (100 - discount) / 100 * units_sold, exact as decimal(37,4).

    The discount is a percent and is used as given, also outside 0-20.  NULL
    when any operand is NULL.
    """
    price, discount, units = (F.col(c) if isinstance(c, str) else c for c in (price, discount, units))
    return price * (F.lit(100) - discount) * units * F.lit(Decimal("0.01"))


def gross_revenue() -> Column:
    """units_sold * price, the discount ignored (decimal(23,2))."""
    return F.col("units_sold") * F.col("price")


def audit_revenue() -> Column:
    """(price - discount) * units_sold: the discount misread as an amount."""
    return (F.col("price") - F.col("discount")) * F.col("units_sold")


def forecast_error() -> Column:
    """units_sold - demand_forecast; negative means the forecast was too high."""
    return F.col("units_sold") - F.col("demand_forecast")


def price_gap() -> Column:
    """competitor_pricing - price: positive when we are cheaper."""
    return F.col("competitor_pricing") - F.col("price")


def understocked() -> Column:
    """Units sold exceeded opening stock (NULL when either is NULL)."""
    return F.col("inventory_level") < F.col("units_sold")


def short_of_forecast() -> Column:
    """Opening stock was below the demand forecast (NULL when either is NULL)."""
    return F.col("inventory_level") < F.col("demand_forecast")


# Discount bands, inclusive, in band order: (low, high, long label, short
# label).  Long labels use ASCII hyphens, short labels use en dashes (U+2013).
DISCOUNT_BANDS = [
    (0, 0, "No Discount (0%)", "No Discount (0%)"),
    (1, 5, "Low Discount (1-5%)", "Low (1–5%)"),
    (6, 10, "Moderate Discount (6-10%)", "Moderate (6–10%)"),
    (11, 15, "High Discount (11-15%)", "High (11–15%)"),
    (16, 20, "Very High Discount (16-20%)", "Very High (16–20%)"),
]


def discount_band(labels: str = "long", bands=DISCOUNT_BANDS) -> Column:
    """Band label of the row's discount; NULL outside every band or for NULL."""
    idx = 2 if labels == "long" else 3
    expr = None
    for band in bands:
        cond = F.col("discount").between(band[0], band[1])
        expr = F.when(cond, F.lit(band[idx])) if expr is None else expr.when(cond, F.lit(band[idx]))
    return expr


# Price positions by the gap g = competitor price - our price, edges inclusive.
def price_position(near: int = 1, far: int = 5) -> Column:
    g = price_gap()
    return (
        F.when(g > far, F.lit("Much Cheaper"))
        .when(g.between(near, far), F.lit("Slightly Cheaper"))
        .when(g.between(-far, -near), F.lit("Slightly Expensive"))
        .when(g < -far, F.lit("Much Expensive"))
        .otherwise(F.lit("Same Price"))
    )
