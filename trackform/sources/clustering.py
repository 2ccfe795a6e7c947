"""Data clustering for looking up a few keys without a full table scan.

Rows are sorted by a hash of the clustering key, then by date, and written in small Parquet row
groups. Predicates on those two columns are pushed down, so Parquet statistics and Bloom filters
can skip non-matching row groups.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    unix_date,
    xxhash64,
)

GROUP_ROWS_SETTING = "spark.trackform.lookupGroupRows"
HASH, DAY = "_group_hash", "_day"

_DEFAULT_GROUP_ROWS = 512
_MAX_LISTED_GROUPS = 50_000
_NULL_DATE_SENTINEL = 2**31 - 1


def _min_day_filter(min_day: int) -> Column:
    """Build a lower-bound predicate on the day column, or a literal true if there is no bound.

    A pushed-down Parquet filter costs extra reads in every row group, even if it matches all rows.
    """
    return lit(True) if min_day == -_NULL_DATE_SENTINEL else col(DAY) >= min_day


@dataclass(frozen=True)
class Clustering:
    """Clusters rows by the ``group`` column and sorts each group by ``date``, nulls last.

    Set ``starts_grouped`` if the initial load is already partitioned, e.g. by :attr:`place`.
    """

    group: str
    date: str | None = None
    starts_grouped: bool = False

    @property
    def place(self) -> Column:
        """The clustering key's hash normalized to [0, 1), giving its position in storage order."""
        return shiftright(xxhash64(self.group), 32) / float(2**32) + 0.5

    def _marked(self, df: DataFrame) -> DataFrame:
        has_date_column = self.date in df.columns
        epoch_day = (
            coalesce(unix_date(self.date), lit(_NULL_DATE_SENTINEL))
            if has_date_column
            else lit(-_NULL_DATE_SENTINEL)
        )
        return df.withColumns({HASH: xxhash64(self.group), DAY: epoch_day})

    def arrange(self, df: DataFrame, key: str, is_first: bool) -> DataFrame:
        """Partition and sort ``df`` for writing. The unique ``key`` splits skewed groups across tasks."""
        keyed_df = self._marked(df)
        if not (is_first and self.starts_grouped):
            keyed_df = keyed_df.repartitionByRange(HASH, DAY, key)
        return keyed_df.sortWithinPartitions(HASH, DAY)

    def write_options(self, spark: SparkSession) -> dict[str, str]:
        max_row_group_rows = spark.conf.get(
            GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)
        )
        return {
            "parquet.block.row.count.limit": max_row_group_rows,
            f"parquet.bloom.filter.enabled#{HASH}": "true",
            f"parquet.bloom.filter.expected.ndv#{HASH}": max_row_group_rows,
            f"parquet.bloom.filter.fpp#{HASH}": "1e-6",
        }

    def near(self, lookup_df: DataFrame) -> Column:
        """Build a pushdown predicate for the groups in ``lookup_df``, from its earliest date if any.

        The predicate may match extra rows. Above ``_MAX_LISTED_GROUPS`` groups, an IN list would
        skip little data, so only the date filter is applied.
        """
        keyed_df = self._marked(lookup_df)
        groups = keyed_df.groupBy(HASH).agg(F.min(DAY)).take(_MAX_LISTED_GROUPS + 1)
        if not groups:
            return lit(False)
        if len(groups) > _MAX_LISTED_GROUPS:
            return _min_day_filter(keyed_df.agg(F.min(DAY)).first()[0])
        hash_literals = ", ".join(f"{group_hash}L" for group_hash, _ in groups)
        return expr(f"{HASH} IN ({hash_literals})") & _min_day_filter(
            min(day for _, day in groups)
        )
