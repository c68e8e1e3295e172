"""Utilities for handling data skew when one subject, session or gap accounts for a large share of all rows."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorframe.storage import enable_checkpoints

# Session config: the maximum rows per key that are processed together, and the broadcast size threshold.
CHUNK_ROWS_CONF_KEY = "spark.sensorframe.chunkRows"
BROADCAST_BYTES_CONF_KEY = "spark.sensorframe.broadcastBytes"
DEFAULT_CHUNK_ROWS = 2**16
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Per-row overhead in a broadcast hash table, on top of the row's values.
ROW_OVERHEAD_BYTES = 48
# Only the hottest keys are salted. Keys beyond this cap each hold under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000
MAX_SALTS = 100_000


def chunk_rows(spark: SparkSession) -> int:
    """Return the configured number of rows per key that a task processes at a time."""
    return int(spark.conf.get(CHUNK_ROWS_CONF_KEY, str(DEFAULT_CHUNK_ROWS)))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a helper column name that does not collide with any column in `dfs`, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    census: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    `lookup` is checkpointed and measured in the same pass, then broadcast if it is small enough. Otherwise each hot
    key is salted in proportion to its row count, and its lookup rows are replicated for every salt. If `df` is
    expensive to compute, pass a cheaper DataFrame with similar row counts per key as `census`. If each row holds many
    samples, `weight` gives the sample count. `how` is inner, left, left_semi or left_anti. Both strategies return the
    same rows and columns as a plain join. Salting is skipped if there are no hot keys, so input that is bucketed by
    the join keys is not shuffled.
    """
    spark = df.sparkSession
    observation = Observation()
    enable_checkpoints(spark)
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    # `lookup` often shares lineage with `df`. `toDF` assigns new column IDs to avoid an ambiguous self-join.
    lookup = (
        lookup.observe(observation, F.sum(row_bytes).alias("bytes"))
        .checkpoint()
        .toDF(*lookup.columns)
    )
    if (observation.get["bytes"] or 0) <= int(
        spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    ):
        return df.join(F.broadcast(lookup), keys, how)

    key_size = F.count("*") if weight is None else F.sum(weight)
    salt_col = unique_column_name("_salt", df, lookup)
    n_salts_col = unique_column_name("_salts", df, lookup)
    hot_keys = F.broadcast(
        (df if census is None else census)
        .groupBy(*keys)
        .agg(
            F.least(F.ceil(key_size / chunk_rows(spark)), F.lit(MAX_SALTS)).alias(
                n_salts_col
            )
        )
        .filter(F.col(n_salts_col) > 1)
        .orderBy(F.desc(n_salts_col))
        .limit(MAX_SALTED_KEYS)
        .checkpoint()
        .toDF(*keys, n_salts_col)
    )
    if hot_keys.isEmpty():
        return df.join(lookup.hint("merge"), keys, how)

    n_salts = F.coalesce(n_salts_col, F.lit(1))
    hash_cols = [
        quote_identifier(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.when(n_salts > 1, F.pmod(F.xxhash64(*hash_cols), n_salts)).otherwise(0)
    salted = df.join(hot_keys, keys, "left").withColumn(salt_col, salt)
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(
        salt_col, n_salts_col
    )


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, stored in column `name`.

    Ranges are first split into subranges and repartitioned, so that no single task has to expand a long range.
    """
    spark = df.sparkSession
    stride = chunk_rows(spark)
    start = F.col("_stride_start")
    return (
        df.withColumn(
            "_stride_start", F.explode(F.sequence(first, last, F.lit(stride)))
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(
            name, F.explode(F.sequence(start, F.least(start + stride - 1, last)))
        )
        .drop("_stride_start")
    )
