"""The sparse user-item rating matrix used by neighbourhood methods."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.baselines import Fallback, side_means
from starcast.operators.pairing import Histories
from starcast.operators.ratings import PAIR, union_sides, get_latest_ratings, transposed
from starcast.operators.skew import TILE_ROWS, is_unskewed, mark_hot_keys
from starcast.session import num_buckets_for, fits_broadcast, map_concurrently
from starcast.workspace import materialize, materialize_buckets

_CELL_COLUMNS = (*PAIR, "rating", "n_rows")


@dataclass(frozen=True)
class RatingMatrix(Histories):
    """Cells with each pair's latest ``rating`` and row count (``n_rows``), plus mean ratings as a fallback."""

    fallback: Fallback

    @classmethod
    def of(cls, train: DataFrame, tile_rows: int = TILE_ROWS) -> "RatingMatrix":
        """Build the matrix from training ratings. Without ``line_no``, a duplicate pair keeps its highest rating.

        Large inputs are shuffled once and bucketed by user, unless a user has too many rows for one task.
        """
        spark = train.sparkSession
        order_col = "line_no" if "line_no" in train.columns else None
        marked_train = mark_hot_keys(train)
        bucket_by_user = is_unskewed(marked_train, ["user_id"])
        if bucket_by_user:
            cells, means = _cells_and_means_by_user(marked_train, order_col)
        else:
            latest_ratings = get_latest_ratings(train, order_col).select(*_CELL_COLUMNS)
            cells, means = map_concurrently(
                spark, materialize, [latest_ratings, side_means(train)]
            )
        n_rows, max_user_rows = (
            means.filter("side = 'user'").selectExpr("sum(n)", "max(n)").first()
        )
        fallback = Fallback.from_means(means)
        return cls(
            mark_hot_keys(cells),
            n_rows or 0,
            max_user_rows or 0,
            tile_rows,
            fallback,
            stored_by_user=bucket_by_user,
        )

    @property
    def items(self) -> DataFrame:
        """Distinct item ids, including every item in ``cells``."""
        return self.fallback.item_means.select("item_id")

    @cached_property
    def joinable_fallback(self) -> Fallback:
        """The fallback, with a broadcast hint on its item means if they fit and the matrix is bucketed by user."""
        if self.stored_by_user and fits_broadcast(self.items):
            return replace(
                self.fallback, item_means=F.broadcast(self.fallback.item_means)
            )
        return self.fallback

    def transposed(self) -> "RatingMatrix":
        """Return the matrix with users and items swapped."""
        max_raters = (
            self.cells.groupBy("item_id")
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
        user_means = self.fallback.user_means
        item_means = self.fallback.item_means
        fallback = Fallback(
            item_means.toDF(*user_means.columns), user_means.toDF(*item_means.columns)
        )
        return RatingMatrix(
            transposed(self.cells), self.n_cells, max_raters, self.tile_rows, fallback
        )


def _cells_and_means_by_user(
    train: DataFrame, order_col: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the cells bucketed by user, and the ``side_means`` of all rows, aggregated from those cells."""
    n_buckets = num_buckets_for(train.sparkSession, train.count())
    partial_aggs = F.expr("sum(double(rating)) AS total"), F.expr(
        "count(rating) AS n_rated"
    )
    latest_ratings = get_latest_ratings(
        train.repartition(n_buckets, "user_id"), order_col, *partial_aggs
    )
    cells = materialize_buckets(
        latest_ratings.select(*_CELL_COLUMNS, "total", "n_rated"), "user_id", n_buckets
    )
    mean_aggs = F.expr("sum(n_rows) AS n"), F.expr(
        "try_divide(sum(total), sum(n_rated)) AS mean_rating"
    )
    means = union_sides(
        *(cells.groupBy(key).agg(*mean_aggs) for key in PAIR), "n", "mean_rating"
    )
    return cells.select(*_CELL_COLUMNS), materialize(means)
