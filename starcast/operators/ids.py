"""Integer surrogate keys for string ids, using a fixed 32-bit hash or collision-free dictionary encoding.

A dictionary has the columns ``side`` ('user' or 'item'), ``id`` and ``idx``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import id_hash
from starcast.operators.baselines import side_means
from starcast.operators.ordering import add_row_numbers
from starcast.operators.placement import find_collision_free_seed
from starcast.operators.ratings import (
    PAIR,
    SIDES,
    union_sides,
    explode_by_side,
    select_side,
)
from starcast.operators.skew import lookup, mark_hot_keys
from starcast.session import fits_broadcast, is_small
from starcast.workspace import materialize

_PUT_ASIDE = {"user_id": "_user_text", "item_id": "_item_text"}


def id_dictionary(ratings: DataFrame) -> DataFrame:
    """Index each side's distinct ids from 0 in code point order, including their ``n`` and ``mean_rating``."""
    return add_row_numbers(side_means(ratings), ["side"], ["id"], "idx")


def hash_dictionary(ratings: DataFrame) -> DataFrame:
    """Build a dictionary of hashed keys. On a hash collision, keep the id with the highest ``line_no``."""
    ids = (
        explode_by_side(ratings, "line_no")
        .groupBy("side", "id")
        .agg(F.expr("max(line_no) AS line_no"))
    )
    return (
        ids.withColumn("idx", id_hash("id"))
        .groupBy("side", "idx")
        .agg(F.expr("max_by(id, line_no) AS id"))
    )


def new_dictionary_entries(dictionary: DataFrame, events: DataFrame) -> DataFrame:
    """Return entries for new ids in ``events``, continuing the dictionary's indexes in first-seen order."""
    occurrences = explode_by_side(events, "event_id").filter("id IS NOT NULL")
    first_seen = occurrences.groupBy("side", "id").agg(
        F.expr("min(event_id) AS event_id")
    )
    new_ids = first_seen.join(dictionary, ["side", "id"], "left_anti")
    next_idx = dictionary.groupBy("side").agg(F.expr("max(idx) + 1L AS next_free"))
    numbered = add_row_numbers(new_ids, ["side"], ["event_id", "id"], "position")
    # next_idx has one row per side, so it is safe to broadcast.
    return numbered.join(F.broadcast(next_idx), "side", "left").selectExpr(
        "side", "id", "coalesce(next_free, 0) + position AS idx"
    )


def encode_ids(
    ratings: DataFrame, dictionary: DataFrame | None = None, few_items: bool = False
) -> DataFrame:
    """Add ``user_idx`` and ``item_idx`` from ``dictionary`` (null for unknown ids), or by hashing if it is None.

    Hashing needs no shuffle, but the collision probability reaches 50% at about 77,000 ids. With
    ``few_items``, the dictionary's item entries are broadcast.
    """
    if dictionary is None:
        return ratings.withColumns(
            {f"{side}_idx": id_hash(f"{side}_id") for side in SIDES}
        )
    encoded = mark_hot_keys(ratings)
    for side in SIDES:
        encoded = lookup(
            encoded, _get_side_entries(dictionary, side, few_items), f"{side}_id"
        )
    return encoded.select(*ratings.columns, "user_idx", "item_idx")


def _get_side_entries(dictionary: DataFrame, side: str, few_items: bool) -> DataFrame:
    entries = select_side(dictionary, side, f"idx AS {side}_idx")
    return F.broadcast(entries) if few_items and side == "item" else entries


def replace_ids(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the id columns with ``user_idx`` and ``item_idx`` from the ``id_dictionary`` of these ratings.

    For large inputs, both joins use 64-bit hashes as join keys, verified against the dictionary to be collision-free.
    """
    if not is_small(ratings) and all(
        dict(ratings.dtypes)[key] == "string" for key in PAIR
    ):
        seed = find_collision_free_seed(dictionary.select("side", "id"))
        dictionary = dictionary.filter("id IS NOT NULL").withColumn(
            "id", F.expr(f"xxhash64({seed}, side, id)")
        )
        hashes = {
            f"{side}_id": F.expr(f"xxhash64({seed}, '{side}', {side}_id)")
            for side in SIDES
        }
        ratings = ratings.withColumns(hashes)
    return encode_ids(ratings, dictionary).drop(*PAIR)


def decode_ids(
    encoded: DataFrame, dictionary: DataFrame, prefix: str = "", few_items: bool = False
) -> DataFrame:
    """Decode ``user_idx`` and ``item_idx``, adding the original ids as ``<prefix>user_id`` and ``<prefix>item_id``."""
    decoded = mark_hot_keys(encoded, ["user_idx", "item_idx"])
    for side in SIDES:
        ids = _get_side_entries(dictionary, side, few_items).toDF(
            f"{prefix}{side}_id", f"{side}_idx"
        )
        decoded = lookup(decoded, ids, f"{side}_idx")
    return decoded.select(*encoded.columns, f"{prefix}user_id", f"{prefix}item_id")


@dataclass(frozen=True)
class CompactIds:
    """Training ratings with ids replaced by integer surrogate keys, unless the input is too small to benefit.

    Neighbourhood methods shuffle each id many times, and an integer key is much smaller than a string id.
    Item keys preserve the sort order of the ids, so tie-breaking is unchanged. User keys are hashes verified
    to be collision-free, so they can be added to the ratings without a shuffle.
    """

    train: DataFrame
    dictionary: DataFrame | None
    few_items: bool = False

    @classmethod
    def of(cls, train: DataFrame) -> "CompactIds":
        """Encode the ids in ``train``, leaving small inputs unchanged."""
        if is_small(train):
            return cls(train, None)
        ids = materialize(explode_by_side(train).filter("id IS NOT NULL").distinct())
        seed = find_collision_free_seed(ids)

        def hash_id(side: str) -> Column:
            return F.expr(
                f"if({side}_id IS NULL, NULL, xxhash64({seed}, '{side}', {side}_id))"
            )

        items = materialize(
            add_row_numbers(select_side(ids, "item"), [], ["item_id"], "idx")
        )
        item_keys = items.withColumn("item_id", hash_id("item"))
        hashed_train = train.withColumns(
            {f"{side}_id": hash_id(side) for side in SIDES}
        )
        columns = [
            F.col("idx").alias(name) if name == "item_id" else name
            for name in train.columns
        ]
        if fits_broadcast(item_keys):
            encoded = hashed_train.join(
                F.broadcast(item_keys), "item_id", "left"
            ).select(columns)
        else:
            encoded = materialize(
                lookup(
                    mark_hot_keys(hashed_train, ["item_id"]), item_keys, "item_id"
                ).select(columns)
            )
        users = select_side(ids, "user").withColumn("idx", hash_id("user"))
        return cls(encoded, union_sides(users, items, "idx"), fits_broadcast(items))

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Encode pairs with the training keys, saving the original ids in temporary columns. Unseen ids become null."""
        if self.dictionary is not None:
            encoded = encode_ids(
                pairs, self.dictionary, self.few_items
            ).withColumnsRenamed(_PUT_ASIDE)
            keyed = encoded.withColumnsRenamed(
                {"user_idx": "user_id", "item_idx": "item_id"}
            )
            pairs = materialize(keyed.select(*pairs.columns, *_PUT_ASIDE.values()))
        return mark_hot_keys(pairs)

    def restore(self, rows: DataFrame) -> DataFrame:
        """Restore the original ids from the columns saved by ``encode`` if present, otherwise from the dictionary."""
        if self.dictionary is None:
            return rows
        if _PUT_ASIDE["user_id"] in rows.columns:
            return rows.withColumns(
                {key: F.col(saved) for key, saved in _PUT_ASIDE.items()}
            ).drop(*_PUT_ASIDE.values())
        keyed = rows.withColumnsRenamed({"user_id": "user_idx", "item_id": "item_idx"})
        keyed = materialize(keyed.withColumnRenamed("neighbor_id", "neighbor_idx"))
        if "neighbor_id" in rows.columns:
            neighbors = _get_side_entries(self.dictionary, "item", self.few_items).toDF(
                "neighbor_id", "neighbor_idx"
            )
            keyed = lookup(
                mark_hot_keys(keyed, ["user_idx", "item_idx", "neighbor_idx"]),
                neighbors,
                "neighbor_idx",
            )
        return decode_ids(keyed, self.dictionary, few_items=self.few_items).select(
            rows.columns
        )


def hash_collisions(rows: DataFrame) -> DataFrame:
    """Find ids whose hashes collide within a side, with their ``id_hash``, the ``n_ids`` sharing it and ``n_rows``."""
    ids = (
        explode_by_side(rows)
        .filter("id IS NOT NULL")
        .groupBy("side", "id")
        .agg(F.expr("count(*) AS n_rows"))
    )
    hashed = materialize(ids.withColumn("id_hash", id_hash("id")))
    collisions = (
        hashed.groupBy("side", "id_hash")
        .agg(F.expr("count(*) AS n_ids"))
        .filter("n_ids > 1")
    )
    return lookup(hashed, collisions, ["id_hash", "side"], "inner").select(
        "side", "id", "id_hash", "n_ids", "n_rows"
    )
