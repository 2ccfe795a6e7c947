"""Row numbering and ranking that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from trackform.operators import measures
from trackform.operators.timeline import Timeline


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Number all rows from 1 by ascending ``order_by``, nulls last. The ordering must have no ties."""
    numbered_df = Timeline(None, tuple(order_by)).scan(
        df, {output_col: measures.count()}
    )
    return numbered_df.withColumn(output_col, col(output_col) + 1)


def rank_within_group(
    df: DataFrame, group_col: str, value_col: str, output_col: str, *, row_id: str
) -> DataFrame:
    """Rank each group's rows by ascending ``value_col``; ties share the lowest rank: 1, 1, 3.

    The rank is null if the group key or the value is null.
    """
    is_new_value = ~col(value_col).eqNullSafe(col("_value_before"))
    new_rank = when(is_new_value, col("_rows_before") + 1)
    ranked_df = Timeline(group_col, (value_col, row_id)).scan(
        df,
        {
            "_rows_before": measures.count(),
            "_value_before": measures.previous_value(col(value_col)),
        },
        {"_shared_rank": measures.latest_known(new_rank)},
    )
    rank = when(col(value_col).isNotNull(), coalesce(new_rank, col("_shared_rank")))
    return ranked_df.select(*df.columns, rank.cast("int").alias(output_col))
