"""Exploratory analysis of long-format crop statistics: quality flags, top crops and the summary report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from fieldcast.crops.yields import AREA, YIELD
from fieldcast.functions.numeric import percent, round_even, total
from fieldcast.operators.distribution import describe, append_null_row
from fieldcast.operators.profile import missing_cells, value_counts
from fieldcast.operators.ranking import get_top_k_per_group

OFFICIAL_FLAG = "A"


def compute_flag_shares(records: DataFrame) -> DataFrame:
    """Compute each flag's share of all records and of yield records, with counts and the year range per scope."""
    scopes = when(col("element") == YIELD, lit(["all", "yield"])).otherwise(
        lit(["all"])
    )
    scoped = records.withColumn("scope", explode(scopes))
    scope_stats = scoped.groupBy("scope").agg(
        count("*").alias("scope_records"),
        count_distinct("item").alias("scope_crops"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    share_pct = round_even(percent(col("n_records"), col("scope_records")), 2).alias(
        "pct"
    )
    # Safe to broadcast: one row per scope, so at most two rows.
    flag_counts = value_counts(scoped, ["scope", "flag"]).join(
        broadcast(scope_stats), "scope"
    )
    return flag_counts.select(
        "scope", "flag", "n_records", share_pct, *scope_stats.columns[1:]
    )


def describe_values(records: DataFrame) -> DataFrame:
    """Compute `describe` statistics for `value`, overall and per element, in a single scan."""
    element = col("element")
    scopes = array(
        struct(lit("all").alias("scope"), lit("").alias("element")),
        struct(lit("element").alias("scope"), element),
    )
    scoped = (
        append_null_row(records)
        .select(inline(scopes), "value")
        .where(element.isNotNull())
    )
    summary = describe(scoped, ["scope", "element"], "value")
    return summary.withColumn("element", when(col("scope") == "element", element))


def _filter_area_and_yield_records(records: DataFrame) -> DataFrame:
    return records.where(col("element").isin(AREA, YIELD) & col("item").isNotNull())


def get_top_crops(records: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` crops by total harvested area and the top `k` by total yield."""
    totals = (
        _filter_area_and_yield_records(records)
        .groupBy("element", "item")
        .agg(total("value").alias("total_value"))
    )
    top_crops = get_top_k_per_group(
        totals, ["element"], [desc("total_value"), "item"], k, "rank"
    )
    return top_crops.select("element", "rank", "item", "total_value")


def get_top_crop_trends(records: DataFrame, k: int = 5) -> DataFrame:
    """Return a yearly time series for each row of `get_top_crops` (at most 2 * k series)."""
    top_crops = broadcast(get_top_crops(records, k).drop("total_value"))
    return (
        _filter_area_and_yield_records(records)
        .where(col("year").isNotNull())
        .join(top_crops, ["element", "item"])
        .groupBy("element", "rank", "item", "year")
        .agg(
            count("value").alias("n_values"),
            total("value").alias("total_value"),
            avg("value").alias("mean_value"),
        )
    )


def _get_latest_year_areas(records: DataFrame) -> DataFrame:
    """Return non-null harvested area records for the latest year, which is determined across all elements."""
    latest_year = records.agg(F.max("year")).scalar()
    return records.where(
        (col("year") == latest_year)
        & (col("element") == AREA)
        & col("value").isNotNull()
    )


def get_largest_crops_by_area(records: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` harvested area records per reporting area for the latest year."""
    ranked = get_top_k_per_group(
        _get_latest_year_areas(records),
        ["area_code"],
        [desc("value"), "row_id"],
        k,
        "rank",
    )
    return ranked.select(
        "area_code",
        "rank",
        "row_id",
        "item",
        "year",
        col("value").alias("area_harvested"),
    )


def _value_range_aggs(prefix: str, element: str) -> list[Column]:
    value = when(col("element") == element, col("value"))
    return [
        agg(value).alias(f"{prefix}_{name}")
        for name, agg in (("min", F.min), ("max", F.max), ("mean", avg))
    ]


def summarize_records(records: DataFrame, k: int = 5) -> DataFrame:
    """Summarize counts, completeness, official share, value ranges and the latest year's top `k` crops in one row."""
    df = records.drop("row_id")
    n_records = count("*")
    n_missing = missing_cells(df)
    crop_areas = (
        _get_latest_year_areas(records)
        .dropna(subset="item")
        .groupBy("item")
        .agg(F.sum("value").alias("area"))
    )
    top_crops = (
        crop_areas.orderBy(desc("area"), "item")
        .limit(k)
        .agg(sort_array(collect_list(struct(-col("area"), "item", "area"))))
    )
    elements = (
        records.select("element")
        .distinct()
        .agg(array_join(sort_array(collect_list("element")), ", "))
    )
    summary = df.agg(
        n_records.alias("n_records"),
        count_distinct("item").alias("n_crops"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        elements.scalar().alias("elements"),
        n_missing.alias("missing_cells"),
        percent(n_missing, n_records * len(df.columns)).alias("missing_pct"),
        percent(count_if(col("flag") == OFFICIAL_FLAG), n_records).alias(
            "official_pct"
        ),
        *_value_range_aggs("area", AREA),
        *_value_range_aggs("yield", YIELD),
        top_crops.scalar().alias("leaders"),
    )
    return summary.withColumns(
        {"top_crops": col("leaders.item"), "top_areas": col("leaders.area")}
    ).drop("leaders")
