"""Ranks, medians and totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.sql import columns, with_columns
from candlemill.sinks.scratch import checkpoint

TOTAL_LABEL = "ALL"


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group, given a total ordering, and the group size as ``group_rows``.

    A window would sort each group in a single task. Instead, rows are range-partitioned and sorted, and the window
    runs only over the per-partition counts. The checkpoint ensures both sides of the join see the same partitions.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    indexed = checkpoint(
        with_columns(
            sorted_df,
            range_id="spark_partition_id()",
            row_id="monotonically_increasing_id()",
        )
    )
    partition_stats = indexed.groupBy(*group_cols, "range_id").agg(
        *columns(first_id="min(row_id)", range_rows="count(*)")
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets = partition_stats.selectExpr(
        *group_cols,
        "range_id",
        f"sum(range_rows) OVER ({partition_clause} ORDER BY range_id) - range_rows - first_id + 1 AS shift",
        f"sum(range_rows) OVER ({partition_clause}) AS group_rows",
    )
    numbered = with_columns(
        indexed.join(offsets, [*group_cols, "range_id"]),
        **{output_col: "row_id + shift"},
    )
    return numbered.drop("range_id", "row_id", "shift")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1. Spark applies the group limit before the shuffle."""
    ranked = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return with_columns(
        ranked.filter(f"{output_col} <= {n}"), **{output_col: f"bigint({output_col})"}
    )


def middle_values(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    """Return the one or two middle values of a column, whose mean is the exact median.

    The built-in ``median`` would collect the entire column in a single task.
    """
    ranked = with_row_number(
        df.select(value_col, tiebreak_col), [], [value_col, tiebreak_col]
    )
    return ranked.filter("2 * position BETWEEN group_rows AND group_rows + 2").select(
        value_col
    )


def aggregate_with_total(
    df: DataFrame, label_col: str, group_cols: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Aggregate by ``label_col`` and add a total row across all labels, flagged with ``is_total``.

    A rollup produces no grand total for empty input, so an all-null placeholder row is added. The aggregate
    expressions must ignore that row, which rules out ``count(*)``.
    """
    if not group_cols:
        placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr(
            f"string(NULL) AS {label_col}"
        )
        df = df.unionByName(placeholder, allowMissingColumns=True)
    aggregated = df.groupingSets(
        [[*group_cols, label_col], [*group_cols]], *group_cols, label_col
    ).agg(*columns(is_total=f"grouping({label_col}) = 1", **agg_exprs))
    return aggregated.filter(f"is_total OR {label_col} IS NOT NULL").selectExpr(
        *group_cols,
        "is_total",
        f"coalesce({label_col}, '{TOTAL_LABEL}') AS {label_col}",
        *agg_exprs,
    )
