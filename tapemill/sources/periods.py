"""Time-based partitioning for Parquet data, so reads and writes touch only the partitions they need."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Default partition value for rows with no date or timestamp.
NO_PARTITIONING = "none"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column ``name``, derived by applying the ``span`` transform to ``column``.

    Partition values sort chronologically as strings.
    """

    name: str
    column: str
    span: Callable[[Column], Column]

    def label_of(self, time_col: Column) -> Column:
        """Return the partition value for a time column, as it appears in the directory name."""
        return F.when(time_col.isNull(), NO_PARTITIONING).otherwise(
            F.coalesce(self.span(time_col).cast("string"), F.lit(NO_PARTITIONING))
        )

    @property
    def label(self) -> Column:
        """The expression for a row's partition value."""
        return self.label_of(F.col(self.column))

    def among(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The result is small, as it is bounded by the time range."""
        return {
            partition_value
            for (partition_value,) in df.select(self.label).distinct().collect()
        }

    def folder(self, partition_value: str) -> str:
        """Return the directory name for a partition value."""
        return f"{self.name}={partition_value}"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_spec: PartitionSpec | None,
    sort_by: Sequence[str],
) -> int:
    """Write ``df`` to a new directory, partitioned if a spec is given, and return the row count."""
    partition_cols = [partition_spec.name] if partition_spec else []
    observation = Observation()
    output_df = (
        df.withColumn(partition_spec.name, partition_spec.label)
        if partition_spec
        else df
    )
    observed_df = output_df.observe(observation, F.count(F.lit(1)).alias("rows"))
    sorted_df = (
        observed_df.sortWithinPartitions(*partition_cols, *sort_by)
        if sort_by
        else observed_df
    )
    writer = sorted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*partition_cols).parquet(path)
    return observation.get["rows"]
