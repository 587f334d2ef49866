"""Calendar expressions: analysis seasons and holiday flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Analysis seasons by calendar month: Winter 11, 12, 1, 2; Spring 3, 4;
# Summer 5-8; Autumn 9, 10.  The feed's own seasonality column is not used.
SEASON_BY_MONTH = {
    1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Summer", 6: "Summer",
    7: "Summer", 8: "Summer", 9: "Autumn", 10: "Autumn", 11: "Winter", 12: "Winter",
}


def season_of_month(month: Column) -> Column:
    """Season name of a month number; NULL for a NULL month."""
    expr = None
    for m, name in SEASON_BY_MONTH.items():
        expr = F.when(month == m, F.lit(name)) if expr is None else expr.when(month == m, F.lit(name))
    return expr


def season_of_date(date: Column | str = "date") -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return season_of_month(F.month(c))


def seasons_table(spark: SparkSession) -> DataFrame:
    """The twelve-row season dimension: month int, season string."""
    return spark.range(1, 13).select(
        F.col("id").cast("int").alias("month")
    ).withColumn("season", season_of_month(F.col("month")))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-NULL holiday dates, flagged true, ready to join on date."""
    return (
        holidays.where(F.col("holiday_date").isNotNull())
        .select(F.col("holiday_date").alias("date"))
        .distinct()
        .withColumn("holiday_flag", F.lit(True))
    )


def with_holiday_flag(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add holiday_flag: true when the row's date is a holiday date.

    The calendar holds one row per holiday, so it is bounded by the number of
    days it spans and is broadcast.  Rows with a NULL date get false.
    """
    flags = F.broadcast(holiday_dates(holidays))
    return rows.join(flags, on="date", how="left").withColumn(
        "holiday_flag", F.coalesce(F.col("holiday_flag"), F.lit(False))
    )
