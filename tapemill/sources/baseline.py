"""Storage for the drift baseline, an immutable feature snapshot that later data is compared against."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import files
from tapemill.columns import FEATURES
from tapemill.operators.drift import union_baseline_and_current
from tapemill.operators.profiles import (
    SortedBaseline,
    oversized_tickers,
    build_profiles,
)
from tapemill.schemas import to_ddl

logger = logging.getLogger(__name__)

_ROWS_PER_BUCKET = 2_000_000
_MIN_BUCKETS, _MAX_BUCKETS = 8, 100_000


def freeze_baseline(features_df: DataFrame, path: str) -> DataFrame:
    """Write a full snapshot of the features to ``path`` and read it back. Fails if a baseline already exists."""
    features_df.write.mode("errorifexists").parquet(path)
    return features_df.sparkSession.read.schema(features_df.schema).parquet(path)


def load_baseline(
    spark: SparkSession, path: str, features: Sequence[str] = FEATURES
) -> DataFrame | None:
    """Read a ``.parquet`` or ``.json`` baseline. Each JSON file contains an array of records.

    Return None if the path is missing or the extension is unsupported, so monitoring is skipped instead of failing.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    if extension not in ("parquet", "json"):
        logger.warning("The baseline %s is neither .parquet nor .json", path)
        return None
    if not files.exists(spark, path):
        logger.warning("There is no baseline at %s", path)
        return None
    schema = {
        "row_id": "bigint",
        "ticker": "string",
        "trade_date": "date",
        **dict.fromkeys(features, "double"),
    }
    reader = spark.read.schema(to_ddl(schema))
    return (
        reader.parquet(path)
        if extension == "parquet"
        else reader.json(path, multiLine=True, mode="FAILFAST")
    )


def get_or_create_sorted_baseline(
    baseline_df: DataFrame, cache_dir: str, features: Sequence[str] = FEATURES
) -> SortedBaseline:
    """Return the baseline as sorted profiles bucketed by ticker, writing them under ``cache_dir`` on first use.

    The path includes a checksum of the values, so a restarted job reuses it and a new baseline gets a new path.
    """
    spark = baseline_df.sparkSession
    values_df = union_baseline_and_current(
        baseline_df, baseline_df.limit(0), features
    ).drop("is_baseline")
    row_hash = F.xxhash64(
        F.lit(list(features)), *values_df.columns, *map(F.isnull, values_df.columns)
    )
    row_count, checksum = values_df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    num_buckets = min(max(row_count // _ROWS_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS)
    path = files.qualified(
        spark, f"{cache_dir}/{row_count}-{int(checksum or 0) % 2**64:016x}"
    )
    table_name = f"tapemill_baseline_{uuid.uuid4().hex}"
    if not files.exists(spark, path):
        with files.create_unique_folder(spark, f"{path}.draft") as temp_dir:
            oversized_tickers(values_df).write.parquet(f"{temp_dir}/copy/oversized")
            profiles_df = build_profiles(
                values_df,
                features,
                spark.read.parquet(f"{temp_dir}/copy/oversized"),
                num_buckets,
            )
            writer = profiles_df.write.bucketBy(num_buckets, "ticker").sortBy("ticker")
            writer.saveAsTable(table_name, "parquet", path=f"{temp_dir}/copy/profiles")
            spark.sql(f"DROP TABLE {table_name}")
            files.move(spark, f"{temp_dir}/copy", path)

    # Spark reads bucketing metadata only from the catalog. The DataFrame retains it, so the table can then be dropped.
    schema_ddl = to_ddl(
        {"ticker": "string", **dict.fromkeys(features, "array<double>")}
    )
    bucket_clause = (
        f"CLUSTERED BY (ticker) SORTED BY (ticker) INTO {num_buckets} BUCKETS"
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION {{at}}",
        at=f"{path}/profiles",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return SortedBaseline(
        baseline_df,
        bucketed_df,
        num_buckets,
        spark.read.schema("ticker string").parquet(f"{path}/oversized"),
    )
