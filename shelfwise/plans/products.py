"""Products, categories and regions: revenue, shares, movement, seasons.

All analyses read the feed as given: repeated rows count, text compares
exactly and NULL values form their own group.  A product's categories are the
distinct (product_id, category) pairs of the whole feed; joining a row to
them means a product recorded under two categories counts in both.  Instead
of joining every fact row to that dimension, rows are first aggregated per
product (or region and product) together with the set of categories seen,
and only the aggregates are joined and exploded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import season_of_date
from shelfwise.functions.numeric import mean_of, percent, quotient, round2
from shelfwise.functions.retail import net_revenue
from shelfwise.operators.shares import with_grand_total, with_group_total
from shelfwise.operators.topn import top_n, top_n_per_group
from shelfwise.plans.warehouse import current_observations
from shelfwise.sources.feed import read_observations

REVENUE = "decimal(38,4)"


def _sums_with_categories(observations: DataFrame, by: list[str | Column], sums: dict[str, Column]) -> DataFrame:
    """Sums per group, and the set of categories seen there as ``_cats``.

    Feed rows are first summed per group and category, which hashes them; the
    set is then collected from those few sums only.
    """
    first = observations.groupBy(*by, "category").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    names = first.columns[: len(by)]
    # A struct keeps a NULL category in the set; collect_set drops bare NULLs.
    cats = F.collect_set(F.struct(F.col("category"))).alias("_cats")
    return first.groupBy(*names).agg(*[F.sum(n).alias(n) for n in sums], cats)


def _explode_categories(df: DataFrame, cats: str = "_cats") -> DataFrame:
    return df.withColumn("_c", F.explode(cats)).withColumn("category", F.col("_c.category")).drop("_c", cats)


def _product_categories(grouped: DataFrame) -> DataFrame:
    """Global category set per non-NULL product from a per-(x, product) aggregate."""
    return grouped.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.array_distinct(F.flatten(F.collect_list("_cats"))).alias("_all_cats")
    )


def products_per_category(observations: DataFrame) -> DataFrame:
    """Number of distinct (product_id, category) pairs per category value."""
    pairs = observations.select("product_id", "category").distinct()
    return pairs.groupBy("category").agg(F.count(F.lit(1)).alias("num_products"))


def product_revenue(observations: DataFrame) -> DataFrame:
    """Total net revenue per product_id value."""
    return observations.groupBy("product_id").agg(F.sum(net_revenue()).cast(REVENUE).alias("prod_rev"))


def product_revenue_share(observations: DataFrame) -> DataFrame:
    """Net revenue per product and its percent of the revenue of all rows."""
    per = observations.groupBy("product_id").agg(F.sum(net_revenue()).alias("_rev"))
    return with_grand_total(per, "_rev", "_total").select(
        "product_id",
        round2(F.col("_rev")).alias("prod_rev"),
        round2(percent(F.col("_rev"), F.col("_total"))).alias("percent_of_total_revenue"),
    )


def _category_revenue(observations: DataFrame) -> DataFrame:
    known = observations.where(F.col("product_id").isNotNull())
    return _explode_categories(_sums_with_categories(known, ["product_id"], {"_rev": net_revenue()}))


def category_revenue_share(observations: DataFrame) -> DataFrame:
    """Net revenue per category (via the product dimension) and its percent
    of the total over all categories."""
    per = _category_revenue(observations).groupBy("category").agg(F.sum("_rev").alias("_rev"))
    return with_grand_total(per, "_rev", "_total").select(
        "category",
        round2(F.col("_rev")).alias("cat_rev"),
        round2(percent(F.col("_rev"), F.col("_total"))).alias("percent_of_total_revenue"),
    )


def category_normalized_share(observations: DataFrame) -> DataFrame:
    """Category revenue per product of the category, as a percent of that
    figure summed over categories."""
    per = _category_revenue(observations).groupBy("category").agg(
        F.count(F.lit(1)).alias("num_products"), F.sum("_rev").alias("_rev")
    )
    per = per.withColumn("_ratio", quotient(F.col("_rev"), F.col("num_products")))
    return with_grand_total(per, "_ratio", "_ratio_total").select(
        "category",
        "num_products",
        round2(F.col("_rev")).alias("cat_rev"),
        round2(F.col("_ratio")).alias("avg_rev_per_product"),
        round2(percent(F.col("_ratio"), F.col("_ratio_total"))).alias("normalized_percent_revenue"),
    )


def region_revenue_share(observations: DataFrame) -> DataFrame:
    """Net revenue per region value (the row's own region) and its percent."""
    per = observations.groupBy("region").agg(F.sum(net_revenue()).alias("_rev"))
    return with_grand_total(per, "_rev", "_total").select(
        "region",
        round2(F.col("_rev")).alias("reg_rev"),
        round2(percent(F.col("_rev"), F.col("_total"))).alias("percent_of_total_revenue"),
    )


def region_product_share(observations: DataFrame) -> DataFrame:
    """Each product's exact revenue in a region and its percent of the region."""
    per = observations.groupBy("region", "product_id").agg(F.sum(net_revenue()).alias("_rev"))
    return with_group_total(per, ["region"], "_rev", "_region_rev").select(
        "region",
        "product_id",
        F.col("_rev").cast(REVENUE).alias("total_revenue"),
        round2(percent(F.col("_rev"), F.col("_region_rev"))).alias("percent_of_region_revenue"),
    )


def _region_category(observations: DataFrame) -> DataFrame:
    """Rows (region, product_id, category, _rev): each region-product revenue
    joined to every category of the product."""
    per = _sums_with_categories(observations, ["region", "product_id"], {"_rev": net_revenue()})
    cats = _product_categories(per)
    joined = per.where(F.col("product_id").isNotNull()).drop("_cats").join(cats, on="product_id")
    return _explode_categories(joined, "_all_cats")


def region_category_share(observations: DataFrame) -> DataFrame:
    """Each category's percent of its region's revenue."""
    per = _region_category(observations).groupBy("region", "category").agg(F.sum("_rev").alias("_rev"))
    return with_group_total(per, ["region"], "_rev", "_region_rev").select(
        "region",
        "category",
        round2(F.col("_rev")).alias("total_revenue"),
        round2(percent(F.col("_rev"), F.col("_region_rev"))).alias("percent_of_region_revenue"),
    )


def region_category_normalized_share(observations: DataFrame) -> DataFrame:
    """Within each region, category revenue per product seen there, as a
    percent of that figure summed over the region's categories."""
    per = _region_category(observations).groupBy("region", "category").agg(
        F.sum("_rev").alias("_rev"), F.count(F.lit(1)).alias("product_count")
    )
    per = per.withColumn("_ratio", quotient(F.col("_rev"), F.col("product_count")))
    return with_group_total(per, ["region"], "_ratio", "_ratio_total").select(
        "region",
        "category",
        round2(F.col("_rev")).alias("total_revenue"),
        "product_count",
        round2(F.col("_ratio")).alias("avg_revenue_per_product"),
        round2(percent(F.col("_ratio"), F.col("_ratio_total"))).alias("normalized_percent_contribution"),
    )


def product_movement_class(observations: DataFrame, fast: float = 105.39, slow: float = 89.03) -> DataFrame:
    """Fast, medium or slow moving by mean units per observation row.

    The mean is compared unrounded: sum >= fast * count is exact on decimals.
    """
    sold = {"_sum": F.col("units_sold"), "_n": F.col("units_sold").isNotNull().cast("long")}
    per = _sums_with_categories(observations.where(F.col("product_id").isNotNull()), ["product_id"], sold)
    fast_lim = F.lit(Decimal(str(fast))) * F.col("_n")
    slow_lim = F.lit(Decimal(str(slow))) * F.col("_n")
    label = (
        F.when(F.col("_sum") >= fast_lim, F.lit("Fast-Moving"))
        .when(F.col("_sum") <= slow_lim, F.lit("Slow-Moving"))
        .otherwise(F.lit("Medium-Moving"))
    )
    return _explode_categories(per).select(
        "product_id",
        "category",
        round2(mean_of(F.col("_sum"), F.col("_n"))).alias("avg_units_sold"),
        label.alias("movement_category"),
    )


def product_seasonal_sales(observations: DataFrame) -> DataFrame:
    """Units and net revenue per product and analysis season, years pooled."""
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy("product_id", season_of_date().alias("season"))
        .agg(
            F.sum("units_sold").cast("bigint").alias("total_units_sold"),
            round2(F.sum(net_revenue())).alias("total_revenue"),
        )
    )


def category_seasonal_sales(observations: DataFrame) -> DataFrame:
    """Units and net revenue per category (via the product dimension) and season."""
    sold = {"_units": F.col("units_sold"), "_rev": net_revenue()}
    per = _sums_with_categories(observations, ["product_id", season_of_date().alias("season")], sold)
    cats = _product_categories(per)
    dated = per.where(F.col("product_id").isNotNull() & F.col("season").isNotNull()).drop("_cats")
    joined = _explode_categories(dated.join(cats, on="product_id"), "_all_cats")
    return joined.groupBy("category", "season").agg(
        F.sum("_units").cast("bigint").alias("total_units_sold"),
        round2(F.sum("_rev")).alias("total_revenue"),
    )


def _name_of(spelling: str) -> Column:
    """A name whatever its spelling: case, accents and outer white space don't matter."""
    return F.collate(F.regexp_replace(spelling, r"^\s+|\s+$", ""), "UNICODE_CI_AI")


def merged_label_revenue_share(observations: DataFrame) -> DataFrame:
    """Net revenue per category and per region, all spellings of a name taken
    as one: case, accents and outer white space don't matter.

    ``label`` is the most frequent spelling.  Rows are summed per exact pair of
    spellings first, so the collation is applied to those few sums only.
    """
    exact = observations.groupBy("category", "region").agg(F.sum(net_revenue()).alias("_rev"), F.count(F.lit(1)).alias("_n"))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("spelling")) for d in ("category", "region")])
    spelled = (
        exact.select(F.explode(values).alias("_v"), "_rev", "_n").select("_v.*", "_rev", "_n")
        .groupBy("dimension", "spelling").agg(F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n"))
    )
    merged = spelled.groupBy("dimension", _name_of("spelling").alias("_name")).agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("spelling").alias("spelling"))).alias("_top"),
        F.count("spelling").alias("spellings"), F.sum("_rev").alias("_rev"),
    )
    total = exact.agg(F.sum("_rev").alias("_total"))
    return merged.crossJoin(F.broadcast(total)).select(
        "dimension", F.col("_top.spelling").alias("label"), "spellings", round2(F.col("_rev")).alias("revenue"),
        round2(percent(F.col("_rev"), F.col("_total"))).alias("percent_of_total_revenue"),
    )


def revenue_cube(observations: DataFrame) -> DataFrame:
    """Observations, units and net revenue for every way to keep or sum over
    region, category and month.

    Spellings of a name are one label, the most frequent one.  Rows are summed
    per exact spelling first, so labels and the eight groupings work on those
    sums only, a few per month.
    """
    exact = observations.groupBy("region", "category", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("units_sold").alias("_units"), F.sum(net_revenue()).alias("_rev")
    )
    named = exact
    for dimension in ("region", "category"):
        spelled = exact.where(F.col(dimension).isNotNull()).groupBy(F.col(dimension).alias("_spelling")).agg(F.sum("_n").alias("_seen"))
        best = F.min(F.struct((-F.col("_seen")).alias("n"), F.col("_spelling").alias("label"))).alias("_best")
        labels = spelled.groupBy(_name_of("_spelling").alias("_name")).agg(best, F.collect_list("_spelling").alias("_all"))
        labels = labels.select(F.explode("_all").alias(dimension), F.col("_best.label").alias(f"_{dimension}"))
        named = named.join(labels, dimension, "left")
    named = named.select(F.col("_region").alias("region"), F.col("_category").alias("category"), "month", "_n", "_units", "_rev")
    kept = [(F.grouping(c) == 0).alias(f"by_{c}") for c in ("region", "category", "month")]
    return named.cube("region", "category", "month").agg(
        *kept, F.sum("_n").alias("n_observations"), F.sum("_units").cast("bigint").alias("units"),
        F.sum("_rev").cast("decimal(38,4)").alias("revenue"),
    ).select("by_region", "by_category", "by_month", "region", "category", "month", "n_observations", "units", "revenue")


def revenue_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_cube(current_observations(spark, source_dir, ["region", "category", "units_sold", "price", "discount"]))


def merged_label_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return merged_label_revenue_share(read_observations(spark, source_dir))


def _region_product_units(observations: DataFrame) -> DataFrame:
    return observations.groupBy("region", "product_id").agg(
        F.sum("units_sold").cast("bigint").alias("total_units_sold")
    )


def top_region_products(observations: DataFrame, n: int = 10) -> DataFrame:
    """The n region-product pairs with the most units over all regions."""
    order = [
        F.col("total_units_sold").desc_nulls_last(),
        F.col("region").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    ]
    return top_n(_region_product_units(observations), order, n)


def top_products_per_region(observations: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the most units within each region value."""
    order = [F.col("total_units_sold").desc_nulls_last(), F.col("product_id").asc_nulls_first()]
    return top_n_per_group(_region_product_units(observations), ["region"], order, n, "rank_in_region").withColumn(
        "rank_in_region", F.col("rank_in_region").cast("int")
    )


def products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_per_category(read_observations(spark, source_dir))


def product_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_revenue(read_observations(spark, source_dir))


def product_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_revenue_share(read_observations(spark, source_dir))


def category_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue_share(read_observations(spark, source_dir))


def category_normalized_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_normalized_share(read_observations(spark, source_dir))


def region_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_revenue_share(read_observations(spark, source_dir))


def region_product_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_product_share(read_observations(spark, source_dir))


def region_category_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_category_share(read_observations(spark, source_dir))


def region_category_normalized_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_category_normalized_share(read_observations(spark, source_dir))


def product_movement_class_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_movement_class(read_observations(spark, source_dir))


def product_seasonal_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_seasonal_sales(read_observations(spark, source_dir))


def category_seasonal_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_seasonal_sales(read_observations(spark, source_dir))


def top_region_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_region_products(read_observations(spark, source_dir))


def top_products_per_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_per_region(read_observations(spark, source_dir))
