"""Row numbers, running totals and lead values that never sort a whole table or hot key in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.operators.skew import find_hot_keys
from starmill.schemas import BIGINT
from starmill.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within the partition in the low 33 bits.
ROW_INDEX_MASK = 2**33 - 1


def row_index_in_partition() -> Column:
    """Return a zero-based index within each partition, counting only the rows it is evaluated for."""
    return F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers from 1 to N, ordered by ``order_by``, as the first column.

    ``running_totals`` maps additional output columns to the integer columns to sum cumulatively in that order.

    Rows are range-partitioned and sorted, then materialized because Spark would pick different boundaries
    on recomputation. A row's number is its position in its partition plus the row count of earlier partitions.
    Only one summary row per partition is collected.
    """
    running_totals = running_totals or {}
    partitioned = materialize(
        # Breaking ties by input partition lets a large group of equal rows span several range partitions.
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            row_index_in_partition().alias("_place"),
        )
    )
    sums = [
        total(value_col).alias(total_col)
        for total_col, value_col in running_totals.items()
    ]
    partition_stats = {
        row["_slice"]: row
        for row in partitioned.groupBy("_slice")
        .agg(F.count("*").alias(output_col), *sums)
        .collect()
    }

    def partition_offset(measure: str) -> Column:
        subtotals = (
            partition_stats[n][measure] if n in partition_stats else 0
            for n in range(max(partition_stats, default=0))
        )
        offsets = ", ".join(f"{offset}L" for offset in accumulate(subtotals, initial=0))
        return F.get(F.expr(f"array({offsets})"), "_slice")

    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        (partition_offset(output_col) + F.col("_place") + 1).alias(output_col),
        *df.columns,
        *(
            (
                partition_offset(total_col)
                + F.sum(F.zeroifnull(value_col)).over(running_window)
            ).alias(total_col)
            for total_col, value_col in running_totals.items()
        ),
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a score from 1 to ``num_quantiles`` for each of the non-null integer ``metrics``.

    The score is 1 + floor(num_quantiles * W / N), where W of the N rows have a strictly lower value. Only
    distinct values are sorted, in one sort for all metrics, and only the lower bound of each score
    is collected.
    """
    metrics = {name: metric.cast(BIGINT) for name, metric in metrics.items()}
    values = df.select(F.posexplode(F.array(*metrics.values())).alias("merit", "value"))
    value_counts = values.groupBy("merit", "value").agg(F.count("*").alias("rows"))
    ranked = number_rows(
        value_counts, [F.col("merit"), F.col("value")], "place", {"so_far": "rows"}
    )

    row_count = max(df.count(), 1)
    lower_count = (
        F.col("so_far") - F.col("rows") - F.col("merit").cast(BIGINT) * row_count
    )
    score = F.call_function("div", lower_count * num_quantiles, F.lit(row_count)) + 1
    lower_bounds = (
        ranked.groupBy("merit", score.alias("score"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def score_metric(index: int, metric: Column) -> Column:
        candidate_scores = (
            F.when(metric >= bound.value, bound.score)
            for bound in lower_bounds
            if bound.merit == index
        )
        return F.greatest(F.lit(1), F.lit(None), *candidate_scores)

    return df.withColumns(
        {
            name: score_metric(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def row_number_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number the rows of each key from 1, ordered by ``order_by``. Null keys form one group."""
    non_hot_df, hot_df = _split_off_hot_keys(df, [key], order_by)
    ranked = non_hot_df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast(BIGINT),
    )
    if hot_df is None:
        return ranked

    # Safe to broadcast: one row per hot key, and there are at most a few hundred.
    start_positions = hot_df.groupBy(F.col(key).alias("_key")).agg(
        F.min("_position").alias("_start")
    )
    joined = hot_df.join(
        F.broadcast(start_positions), F.col(key).eqNullSafe(F.col("_key"))
    )
    return ranked.unionByName(
        joined.select(
            *df.columns, (F.col("_position") - F.col("_start") + 1).alias(output_col)
        )
    )


def lead_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's next ``value_col`` in ``order_by`` order, or null on its last row. Null keys form one group."""
    non_hot_df, hot_df = _split_off_hot_keys(df, keys, order_by)
    with_lead = non_hot_df.withColumn(
        output_col, F.lead(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if hot_df is None:
        return with_lead

    next_rows = hot_df.select(
        (F.col("_position") - 1).alias("_position"),
        F.struct(*keys).alias("_next_key"),
        F.col(value_col).alias(output_col),
    )
    next_value = F.when(F.struct(*keys) == F.col("_next_key"), F.col(output_col))
    return with_lead.unionByName(
        hot_df.join(next_rows, "_position", "left").select(
            *df.columns, next_value.alias(output_col)
        )
    )


def _split_off_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows a regular window can handle and hot-key rows numbered with a global ``_position``.

    Only the first key column is checked: if a composite key is hot, so is its first column.
    """
    hot_keys = find_hot_keys(df, keys[0])
    if not hot_keys:
        return df, None
    is_hot = hot_keys.contains(F.col(keys[0]))
    return df.filter(~is_hot), number_rows(
        df.filter(is_hot), [*map(F.col, keys), *order_by], "_position"
    )
