"""Row numbers and running totals over groups too large for one task.

A plain window sorts a whole group in one task. Here the rows are range-partitioned, so a large group
spans many partitions, and only one summary row per partition is carried over to the next.
Group columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.skew import lookup, top_k, with_hot_shares
from starcast.workspace import materialize, materialize_summary


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a bigint column that numbers each group's rows from 0, without gaps, in the given order."""
    partitioned = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return add_row_numbers_by_position(
        with_positions(partitioned.withColumn("_slice", F.spark_partition_id())),
        group_cols,
        ["_slice"],
        output_col,
    )


def with_positions(df: DataFrame, **options: str) -> DataFrame:
    """Add a ``_position`` that increments within each partition and materialize. ``options`` go to ``materialize``."""
    return materialize(
        df.withColumn("_position", F.monotonically_increasing_id()), **options
    )


def add_row_numbers_by_position(
    df: DataFrame,
    group_cols: Sequence[str],
    segment_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 0 in the order recorded by ``with_positions``.

    The ``segment_cols``, which are dropped, identify and order segments of consecutive rows within a
    partition, such as file splits.
    """
    segment_counts = df.groupBy(*group_cols, *segment_cols).agg(
        F.expr("count(*) AS _rows"), F.expr("max(_position) AS _last")
    )
    if group_cols:
        cumulative_counts = materialize_summary(
            segment_counts.withColumn(
                "_so_far",
                F.sum("_rows").over(
                    Window.partitionBy(*group_cols).orderBy(*segment_cols)
                ),
            )
        )
    else:
        # Safe to collect: one row per partition or file split, which is no more than the driver already tracks.
        table = segment_counts.toArrow().sort_by(
            [(column, "ascending") for column in segment_cols]
        )
        cumulative_counts = df.sparkSession.createDataFrame(
            table.append_column("_so_far", pc.cumulative_sum(table["_rows"]))
        )
    data_cols = [
        column for column in df.columns if column not in (*segment_cols, "_position")
    ]
    row_number = F.expr("_so_far - 1 - (_last - _position)")
    return df.join(cumulative_counts, [*group_cols, *segment_cols], "left").select(
        *data_cols, row_number.alias(output_col)
    )


def top_k_excluding(
    keys_df: DataFrame,
    items: DataFrame,
    order_by: Sequence[Column | str],
    excluded_pairs: DataFrame,
    key: str,
    k: int,
) -> DataFrame:
    """Return the first ``k`` ordered items for each ``key`` in ``keys_df``, skipping its distinct ``excluded_pairs``.

    Each key is joined only to the top ``k + n`` items, where ``n`` is its number of excluded items.
    """
    excluded_counts = excluded_pairs.groupBy(key).agg(F.expr("count(*) AS n_barred"))
    candidate_positions = keys_df.join(excluded_counts, key, "left").selectExpr(
        key, f"explode(sequence(0L, coalesce(n_barred, 0) + {k - 1})) AS position"
    )
    candidate_positions = with_hot_shares(
        candidate_positions, "position", {str(position): 1 / k for position in range(k)}
    )
    candidates = lookup(
        candidate_positions,
        add_row_numbers(items, [], order_by, "position"),
        "position",
        "inner",
    )
    return top_k(
        candidates.join(excluded_pairs, [key, "item_id"], "left_anti"),
        [key],
        ["position"],
        k,
    ).select(key, "item_id")


def compute_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its cumulative aggregate over the group, up to the current row.

    The aggregates must ignore nulls and be able to merge their own partial results, as ``sum``, ``min`` and ``max`` do.
    """

    def aggregate_over(window: Window) -> dict[str, Column]:
        return {
            column: aggregate(column).over(window)
            for column, aggregate in aggregates.items()
        }

    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    across_partitions = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_totals = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(
            *(
                aggregate(column).alias(column)
                for column, aggregate in aggregates.items()
            )
        )
        .withColumns(
            aggregate_over(across_partitions.rowsBetween(Window.unboundedPreceding, -1))
        )
        .withColumn("_carried", F.row_number().over(across_partitions) > 1)
        .filter("_carried")
    )
    within_partition = Window.partitionBy(*group_cols, "_slice").orderBy(
        F.desc_nulls_last("_carried"), *order_by
    )
    return (
        partitioned.unionByName(preceding_totals, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                within_partition.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            )
        )
        .filter("_carried IS NULL")
        .select(df.columns)
    )
