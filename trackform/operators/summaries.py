"""Summary reports with one row per column of a table."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    label_col: str,
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with its name in ``label_col`` and its ``build_aggregates`` results.

    All aggregates are computed in a single scan. An empty input still yields one row per column.
    """
    summary_structs = (
        struct(
            lit(name).alias(label_col),
            *(
                aggregate.alias(alias)
                for alias, aggregate in build_aggregates(name).items()
            ),
        )
        for name in columns
    )
    return df.agg(array(*summary_structs).alias("lines")).select(inline("lines"))
