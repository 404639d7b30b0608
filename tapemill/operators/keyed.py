"""Operations on keyed rows: deduplication, top-N, upserts, surrogate ids and reshaping."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1_024
_ID_BUCKETS = 4_096


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_column``, including its null values.

    Rows with the same key and version must be identical. This uses an aggregate rather than a window, so a
    heavily skewed key is reduced to one row per task before the shuffle.
    """
    agg_exprs = [
        F.expr(f"max_by(`{name}`, `{version_column}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_column: str = "row_no",
    rank_func: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Return each group's rows ranked up to ``limit`` by ``rank_func``, with the 1-based rank in ``rank_column``.

    Spark applies a small limit in each task before the shuffle, which mitigates skew. For
    limits too large for that optimization, a first pass over salted groups has the same effect.
    """

    def filter_top_n(
        input_df: DataFrame, *partition_columns: Column | str
    ) -> DataFrame:
        rank = rank_func().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, rank).filter(
            F.col(rank_column) <= limit
        )

    if limit >= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = filter_top_n(df, *keys, F.pmod(F.xxhash64(*df.columns), _NUM_SALTS))
    return filter_top_n(df, *keys)


def top_n_overall(
    df: DataFrame, order_by: Order, limit: int, rank_column: str = "row_no"
) -> DataFrame:
    """Return the global top ``limit`` rows, numbered from 1. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``target_df`` with ``source_df`` upserted into it. Both must have one row per key.

    A source row overwrites the matching target row, even with nulls, except for the columns in ``keep``.
    Unmatched target rows go through an anti-join, which unlike an outer join avoids shuffling them when
    ``source_df`` is small. ``source_df`` is read more than once, so materialize it first if it is expensive.
    """
    keys = list(keys)
    unmatched_df = target_df.join(source_df.select(keys), keys, "left_anti")
    if keep:
        matched_df = target_df.select(*keys, F.struct(*keep).alias("_old")).join(
            source_df.select(keys), keys, "left_semi"
        )
        preserved_columns = {
            name: F.expr(f"IF(_old IS NULL, `{name}`, _old.`{name}`)") for name in keep
        }
        source_df = source_df.join(matched_df, keys, "left").withColumns(
            preserved_columns
        )
    return unmatched_df.unionByName(source_df.select(unmatched_df.columns))


def with_groups_replaced(
    target_df: DataFrame, keys_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Remove the groups listed in ``keys_df`` from ``target_df`` and append ``source_df`` in their place."""
    return target_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        source_df, allowMissingColumns=True
    )


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, key_column: str
) -> DataFrame:
    """Return the keys whose rows differ between two duplicate-free tables. Only checksums are shuffled."""
    combined_df = new_df.unionByName(old_df, allowMissingColumns=True)
    checksums_df = combined_df.groupBy(key_column).agg(
        F.bit_xor(F.xxhash64(*new_df.columns)).alias("difference")
    )
    return checksums_df.filter("difference != 0").select(key_column)


def anti_join_null_safe(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using null-safe equality."""
    existing_keys_df = existing_df.select(F.struct(*keys).alias("_known"))
    join_condition = " AND ".join(f"`{name}` <=> _known.`{name}`" for name in keys)
    return df.join(existing_keys_df, F.expr(join_condition), "left_anti")


def assign_surrogate_ids(
    df: DataFrame, keys: Sequence[str], existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign each row a unique surrogate id that is not already in ``existing_df``.

    Ids are allocated above the existing maximum, or below the minimum on overflow. They depend only on
    the existing ids and the set of keys, so retries are deterministic. Rows are numbered within interleaved
    hash buckets, which leaves gaps but avoids a global sort and, unlike hashed ids, cannot collide.
    """
    bucket = F.pmod(F.xxhash64(*keys), _ID_BUCKETS)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long")
    )
    offset = (row_number - 1) * _ID_BUCKETS + bucket + 1
    max_id = existing_df.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    min_id = existing_df.agg(F.min(id_column)).scalar()
    return df.withColumn("_step", offset).select(
        F.coalesce(F.try_add(max_id, "_step"), min_id - F.col("_step")).alias(
            id_column
        ),
        *df.columns,
    )


def melt(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Reshape ``columns``, which must share a type, to long format. Unlike ``unpivot``, this preserves partitioning."""
    stack_args = (
        ", ".join(f"'{column}', `{column}`" for column in columns) or "'', double(NULL)"
    )
    return df.select(
        *keep,
        F.expr(
            f"stack({max(len(columns), 1)}, {stack_args}) AS (`{var_name}`, `{value_name}`)"
        ),
    )
