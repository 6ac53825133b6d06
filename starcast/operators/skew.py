"""Skew-tolerant joins and rankings for data in which one key holds a large share of the rows.

``mark_hot_keys`` detects hot keys once, near the source, and records them in the column's metadata. Spark
propagates the metadata through filters, renames, joins and groupings, and ``lookup`` salts the keys it lists.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.session import default_num_partitions, estimate_input_bytes, is_small
from starcast.workspace import materialize_summary

# Rows per side of one tile of a many-to-many join.
TILE_ROWS = 512

# Maximum number of salted values per profiled column. Milder skew is left to Spark's adaptive query execution.
MAX_HOT_VALUES = 256

_HOT_SHARES_KEY = "hot_shares"
_IS_EVEN_KEY = "is_even"
_SALTS_PER_PARTITION = 16
_SAMPLE_BYTES = 4 << 20


def mark_hot_keys(
    df: DataFrame, keys: Sequence[str] = ("user_id", "item_id")
) -> DataFrame:
    """Record in each key column's metadata the values that would each fill over half a shuffle partition.

    Frequencies are estimated from a sample, unless the columns are already marked or the input is small. The
    sample affects only partitioning, never the result.
    """
    unmarked_keys = [
        key for key in keys if key in df.columns and get_hot_shares(df, key) is None
    ]
    if not unmarked_keys or is_small(df):
        return df
    sample = df.select(unmarked_keys).sample(
        min(max(_SAMPLE_BYTES / (estimate_input_bytes(df) + 1), 1e-4), 1.0), seed=0
    )
    # Column 0 is a constant, so its only count is the sample size.
    values = sample.select(
        F.posexplode(
            F.array(F.lit(""), *(F.col(key).cast("string") for key in unmarked_keys))
        )
    )
    counts = (
        values.toDF("column", "value")
        .groupBy("column", "value")
        .agg(F.count("*").alias("n"))
    )
    top_counts = (
        counts.orderBy(F.desc("n"), "column", "value")
        .limit(1 + MAX_HOT_VALUES * len(unmarked_keys))
        .collect()
    )
    n_rows = top_counts[0].n if top_counts else 0
    hot_threshold = n_rows / default_num_partitions(df.sparkSession) / 2
    all_hot_found = (
        len(top_counts) <= MAX_HOT_VALUES * len(unmarked_keys)
        or top_counts[-1].n <= hot_threshold
    )
    for column_idx, key in enumerate(unmarked_keys, start=1):
        hot_values = {
            row.value: row.n / n_rows
            for row in top_counts
            if row.column == column_idx and row.n > hot_threshold
        }
        shares = {
            value: share for value, share in hot_values.items() if value is not None
        }
        df = df.withMetadata(
            key,
            {
                _HOT_SHARES_KEY: json.dumps(shares),
                _IS_EVEN_KEY: all_hot_found and not hot_values,
            },
        )
    return df


def with_hot_shares(df: DataFrame, key: str, shares: Mapping[str, float]) -> DataFrame:
    """Record a column's hot values, as strings, and their shares of the rows in its metadata."""
    return df.withMetadata(key, {_HOT_SHARES_KEY: json.dumps(shares)})


def get_hot_shares(df: DataFrame, key: str) -> dict[str, float] | None:
    """Return the hot values and their shares from a column's metadata, or None if it has not been profiled."""
    return json.loads(df.schema[key].metadata.get(_HOT_SHARES_KEY, "null"))


def salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that spreads the rows of a hot or null key across partitions, and is 0 for all other keys.

    The salt is a hash of the whole row, so a retried task sends every row to the same partition.
    """
    is_null = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    n_salts = F.when(
        is_null, default_num_partitions(rows.sparkSession) * _SALTS_PER_PARTITION
    )
    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    return F.pmod(
        F.xxhash64(*hashable_columns), n_salts.otherwise(_n_salts(rows, keys))
    )


def _n_salts(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a key's salt count: proportional to the share of its rarest component in ``rows``, and at least 1."""
    max_salts = default_num_partitions(rows.sparkSession) * _SALTS_PER_PARTITION

    def count_salts(key: str) -> Column:
        salt_counts = {
            value: math.ceil(share * max_salts)
            for value, share in (get_hot_shares(rows, key) or {}).items()
        }
        key_str = F.col(key).cast("string")
        return F.when(
            key_str.isin(*salt_counts),
            F.from_json(F.lit(json.dumps(salt_counts)), "map<string, int>")[key_str],
        ).otherwise(1)

    return F.least(F.lit(max_salts), *map(count_salts, keys))


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with possibly skewed keys to a lookup table with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise the rows of a marked hot key are salted
    across many partitions, and only that key's table rows are replicated for each salt.

    A key that is known to be unskewed gets a plain join, which shares its partitioning with adjacent
    aggregations. Any other join adds a hash of the key to the join keys, because shared partitioning would
    silently disable Spark's own skew join optimization for unmarked keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_unskewed(rows, keys):
        return rows.join(table, keys, how)
    hash_column = _hash_column_name(keys)
    left = rows if hash_column in rows.columns else _with_hash(rows, keys)
    if all(get_hot_shares(rows, key) for key in keys):
        replicated = table.withColumn(
            hash_column, F.explode(F.sequence(F.lit(0), _n_salts(rows, keys) - 1))
        )
        right = replicated.withColumn(
            hash_column, _key_hash(keys).bitwiseXOR(F.col(hash_column))
        )
    else:
        right = table.withColumn(hash_column, _key_hash(keys))
    return left.join(right, [hash_column, *keys], how).drop(hash_column)


def repartition_for_lookups(rows: DataFrame, key: str) -> DataFrame:
    """Partition and sort rows for ``lookup`` on this key. Once cached, they need no further shuffle for it."""
    rows, columns = (
        (rows, [key])
        if is_unskewed(rows, [key])
        else (_with_hash(rows, [key]), [_hash_column_name([key]), key])
    )
    return rows.repartition(
        default_num_partitions(rows.sparkSession), *columns
    ).sortWithinPartitions(*columns)


def is_unskewed(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key column was profiled and has no hot values, including null."""
    return any(rows.schema[key].metadata.get(_IS_EVEN_KEY) for key in keys)


def _hash_column_name(keys: Sequence[str]) -> str:
    return "_".join(["_hash", *keys])


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that equal integers of different widths get the same hash."""
    return F.expr(f"xxhash64({', '.join(f'string({key})' for key in keys)})")


def _with_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_hash = _key_hash(keys)
    if all(get_hot_shares(rows, key) is not None for key in keys):
        key_hash = key_hash.bitwiseXOR(salt(rows, keys))
    return rows.withColumn(_hash_column_name(keys), key_hash)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a key that may have many distinct rows on both sides.

    Such a key's output is far larger than its input, and Spark only considers input size. Each side is
    therefore hashed into buckets of about ``tile_rows`` rows, and every pair of buckets (a tile) gets
    its own join key. Rows of other keys are not replicated.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false AS is_left")
    )
    hot_keys = materialize_summary(
        tagged_keys.groupBy(key)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {tile_rows}) AS _left_strips"),
            F.expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS _right_strips"),
        )
        .filter("_left_strips * _right_strips > 1")
    )
    tile_keys = [key, "_left", "_right"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        replicated = lookup(df, hot_keys, key).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({this_side}_strips, 1)) AS {this_side}",
            f"explode(sequence(0L, coalesce({other_side}_strips, 1) - 1)) AS {other_side}",
        )
        return replicated.repartition(
            default_num_partitions(df.sparkSession), *tile_keys
        )

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left"), tile_keys)
        .drop("_left", "_right")
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {k}")
