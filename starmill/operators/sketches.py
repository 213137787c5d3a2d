"""Approximate aggregates from mergeable sketches. Each scans once and shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.logic import total

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A frequent-items sketch tracks this many items for each one that could reach the requested share. It then
# reports every value above UNREPORTED_FRACTION of that share. Spark limits a sketch to a million items.
TRACKED_ITEMS_FACTOR = 32
UNREPORTED_FRACTION = 1 / 6
MIN_SUPPORTED_SHARE = TRACKED_ITEMS_FACTOR / 1_000_000

# Sketches are first merged into this many buckets, so no task has to merge one sketch per input partition.
MERGE_BUCKETS = 64


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of any type into a HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def distinct_estimates(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the exact non-null count (``filled_rows``) and the ``distinct_estimate`` per ``column_name``."""
    partial_sketches = _group_by_merge_bucket(df.select(*names)).agg(
        *(
            F.struct(
                F.count(n).alias("rows"), distinct_sketch(F.col(n)).alias("sketch")
            ).alias(n)
            for n in names
        )
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            total(f"{name}.rows").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")).alias(
                "distinct_estimate"
            ),
        )
        for name in names
    ]
    return partial_sketches.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def frequent_values(df: DataFrame, names: Sequence[str], min_share: float) -> DataFrame:
    """Find all values, including null, with at least ``min_share`` of the rows, and none with under 3/4 of that.

    Each result row has ``column_name``, the value in the column of that name, its ``row_estimate``, the exact
    ``total_rows``, and its highest count in any merge bucket (``rows_together``). All columns share one scan.
    """
    if not MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(
            f"A sketch can find shares from {MIN_SUPPORTED_SHARE} to 1, not {min_share}."
        )
    max_items_tracked = F.lit(int(TRACKED_ITEMS_FACTOR / min_share))
    report_threshold = F.floor(F.col("_rows") * min_share * UNREPORTED_FRACTION)

    def get_frequent_entries(name: str) -> Column:
        def build_entry(item: Column) -> Column:
            values = (
                item["item"] if n == name else F.lit(None).cast(df.schema[n].dataType)
                for n in names
            )
            counts = item["count"].alias("_count"), report_threshold.alias(
                "_unreported"
            )
            return F.struct(
                F.lit(name).alias("column_name"),
                *(v.alias(n) for v, n in zip(values, names)),
                *counts,
            )

        return F.transform(
            F.filter(name, lambda item: item["count"] > report_threshold), build_entry
        )

    top_k_aggs = (
        F.call_function(
            "approx_top_k", F.col(name), max_items_tracked, max_items_tracked
        ).alias(name)
        for name in names
    )
    entries = F.flatten(F.collect_list(F.concat(*map(get_frequent_entries, names))))
    # A value may also occur up to the reporting threshold in each merge bucket that does not list it.
    upper_bound = F.sum("_count") + F.first("_slack") - F.sum("_unreported")
    return (
        _group_by_merge_bucket(df.select(*names))
        .agg(F.count("*").alias("_rows"), *top_k_aggs)
        .agg(
            F.sum("_rows").alias("total_rows"),
            F.sum(report_threshold).alias("_slack"),
            entries.alias("_entries"),
        )
        .select("total_rows", "_slack", F.inline("_entries"))
        .groupBy("column_name", *names, "total_rows")
        .agg(
            F.sum("_count").alias("row_estimate"),
            F.max("_count").alias("rows_together"),
            upper_bound.alias("_at_most"),
        )
        .filter(F.col("_at_most") >= F.col("total_rows") * min_share)
        .drop("_at_most")
    )


def trailing_distinct(
    daily: DataFrame, date_col: str, sketch_col: str, spans: Sequence[int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows of ``span`` calendar days ending on each day.

    ``daily`` has one sketch per day. The result has ``date_col``, ``span`` and ``estimate``. Dates are
    partitioned into blocks of ``span`` days, so every window is a suffix of one block plus a prefix of
    the next. Two cumulative unions then replace ``span`` unions per day.
    """
    days = daily.select(
        date_col,
        sketch_col,
        F.unix_date(date_col).alias("at"),
        F.explode(F.lit(list(spans))).alias("span"),
    )
    block_window = Window.partitionBy("span", F.floor(F.col("at") / F.col("span")))

    prefixes = days.withColumn(
        sketch_col, F.hll_union_agg(sketch_col).over(block_window.orderBy("at"))
    )

    window_starts = days.select(
        date_col, "span", (F.col("at") - F.col("span") + 1).alias("at")
    )
    suffixes = (
        window_starts.unionByName(days.drop(date_col), allowMissingColumns=True)
        .withColumn(
            sketch_col,
            F.hll_union_agg(sketch_col).over(block_window.orderBy(F.desc("at"))),
        )
        .filter(F.col(date_col).isNotNull() & (F.hll_sketch_estimate(sketch_col) > 0))
    )
    return (
        prefixes.unionByName(suffixes)
        .groupBy(date_col, "span")
        .agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias("estimate"))
    )


def _group_by_merge_bucket(df: DataFrame):
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        "_lane"
    )
