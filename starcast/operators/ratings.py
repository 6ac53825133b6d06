"""Cast, validate, deduplicate and group rating rows.

A ratings DataFrame has ``user_id``, ``item_id`` and ``rating``. Where the order of the file
matters it also has ``line_no``, which is higher for later lines.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import is_finite
from starcast.operators.ordering import add_row_numbers
from starcast.operators.skew import lookup, mark_hot_keys

SIDES = ("user", "item")
PAIR = ("user_id", "item_id")
RATING_LINE_COLUMNS = ("line_no", "user_id", "item_id", "rating")
OTHER_KEY = {"user_id": "item_id", "item_id": "user_id"}

OnInvalid = Literal["error", "drop", "keep"]


def is_complete() -> Column:
    """Whether a row has a user, an item and a rating."""
    return F.expr("user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL")


def to_ratings(
    df: DataFrame, on_invalid: OnInvalid = "error", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rename and cast the first three columns, by position, to ``user_id``, ``item_id`` and ``rating``.

    A row is invalid if an id is null or its rating is not a finite number. Depending on ``on_invalid``,
    invalid rows fail the job, are dropped, or are kept with a null in the invalid field. Additional
    columns are dropped unless listed in ``keep``.
    """
    if on_invalid not in ("error", "drop", "keep"):
        raise ValueError(
            f"on_invalid must be 'error', 'drop' or 'keep', not {on_invalid!r}"
        )
    if len(df.columns) - len(keep) < 3:
        raise ValueError(
            f"ratings need a user, an item and a rating column, but got {df.columns}"
        )
    names = [
        name if position > 2 and name in keep else f"_{position}"
        for position, name in enumerate(df.columns)
    ]
    ratings = (
        df.toDF(*names)
        .selectExpr(
            "string(_0) AS user_id",
            "string(_1) AS item_id",
            "try_cast(_2 AS double) AS rating",
            *keep,
        )
        .withColumn("rating", F.when(is_finite("rating"), F.col("rating")))
    )
    if on_invalid == "keep":
        return ratings
    if on_invalid == "drop":
        return ratings.filter(is_complete())
    message = F.format_string(
        "invalid rating row: user %s, item %s, rating %s", *PAIR, "rating"
    )
    return ratings.filter(F.assert_true(is_complete(), message).isNull())


def candidate_pairs(test: DataFrame) -> DataFrame:
    """Return the user-item pairs to score, without their ratings. Duplicates are preserved."""
    return test.select(*PAIR)


def transposed(df: DataFrame) -> DataFrame:
    """Swap the ``user_id`` and ``item_id`` column names."""
    return df.toDF(*(OTHER_KEY.get(column, column) for column in df.columns))


def explode_by_side(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into a user row and an item row, each with ``side``, ``id`` and the given columns."""
    return df.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)", *columns
    )


def select_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select the 'user' or 'item' rows of a table keyed by ``side`` and ``id``, renaming ``id`` to ``<side>_id``."""
    return df.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id", *columns)


def union_sides(users: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Union a user table and an item table into one keyed by ``side`` and ``id``."""
    return users.selectExpr("'user' AS side", "user_id AS id", *columns).union(
        items.selectExpr("'item' AS side", "item_id AS id", *columns)
    )


def get_latest_ratings(
    train: DataFrame, order_col: str | None = "line_no", *aggregates: Column
) -> DataFrame:
    """Deduplicate to one row per pair, with its latest rating by ``order_col`` and its row count, ``n_rows``.

    If ``order_col`` is None, the highest rating is kept. Any extra ``aggregates`` are computed per pair and appended.
    """
    if order_col is None:
        rating_aggs = [F.expr("max(rating) AS rating")]
    else:
        rating_aggs = [
            F.expr(f"max_by(rating, {order_col}) AS rating"),
            F.expr(f"max({order_col}) AS {order_col}"),
        ]
    return train.groupBy(*PAIR).agg(
        *rating_aggs, F.expr("count(*) AS n_rows"), *aggregates
    )


def with_observed_ratings(pairs: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Add each pair's row count (``n_train``) and rating (``observed``) from the output of ``get_latest_ratings``."""
    observed = latest_ratings.selectExpr(
        *PAIR, "n_rows AS n_train", "rating AS observed"
    )
    return lookup(pairs, observed, PAIR).select(
        *pairs.columns, F.expr("coalesce(n_train, 0) AS n_train"), "observed"
    )


def with_support(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_rows`` and ``item_rows``: the number of training rows for each id, or null if it has none."""
    for side in SIDES:
        counts = train.groupBy(f"{side}_id").agg(F.expr(f"count(*) AS {side}_rows"))
        pairs = lookup(pairs, counts, f"{side}_id")
    return pairs


def classify_pairs(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_known``, ``item_known`` and the cold-start ``pair_class`` that determines how a pair can be scored."""
    pair_class = """CASE WHEN user_known AND item_known THEN 'warm'
                         WHEN user_known THEN 'new_item'
                         WHEN item_known THEN 'new_user'
                         ELSE 'both_new' END"""
    known_flags = [F.expr(f"{side}_rows IS NOT NULL AS {side}_known") for side in SIDES]
    flagged = with_support(mark_hot_keys(pairs), train).select(
        *pairs.columns, *known_flags
    )
    return flagged.withColumn("pair_class", F.expr(pair_class))


def _collect_sorted_history(group_key: str) -> Column:
    other_key = OTHER_KEY[group_key]
    sorted_ratings = f"sort_array(collect_list(struct(line_no, {other_key}, rating)))"
    return F.expr(
        f"transform({sorted_ratings}, line -> struct(line.{other_key} AS {other_key}, line.rating AS rating))"
    )


def collect_rating_histories(train: DataFrame, group_key: str) -> DataFrame:
    """Return one row per user or item with ``n`` and ``history``, an array of its ratings ordered by ``line_no``.

    Each history is a single value and must fit in memory. If it might not, use ``collect_rating_blocks``.
    """
    return train.groupBy(group_key).agg(
        F.expr("count(*) AS n"), _collect_sorted_history(group_key).alias("history")
    )


def collect_rating_blocks(
    train: DataFrame, group_key: str, block_size: int = 1000
) -> DataFrame:
    """Split each history into consecutive blocks, with a 0-based ``block_no``, ``n`` and ``history``."""
    numbered = add_row_numbers(
        train.select(*RATING_LINE_COLUMNS), [group_key], ["line_no"], "position"
    )
    return numbered.groupBy(
        group_key, F.expr(f"int(position DIV {block_size}) AS block_no")
    ).agg(
        F.expr("int(count(*)) AS n"),
        _collect_sorted_history(group_key).alias("history"),
    )
