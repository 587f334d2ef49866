"""Column expressions shared by the analyses."""

from shelfwise.functions.numeric import (
    exact_mean,
    mean_of,
    percent,
    product_ratio,
    quotient,
    round2,
    variance_pop_exact,
)
from shelfwise.functions.retail import (
    audit_revenue,
    forecast_error,
    gross_revenue,
    net_revenue,
    price_gap,
    short_of_forecast,
    understocked,
)
from shelfwise.functions.calendar import season_of_month

__all__ = [
    "audit_revenue", "exact_mean", "mean_of", "forecast_error", "gross_revenue", "net_revenue",
    "percent", "price_gap", "product_ratio", "quotient", "round2", "season_of_month", "short_of_forecast",
    "understocked", "variance_pop_exact",
]
