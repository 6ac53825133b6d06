"""Queries that assign integer surrogate keys to users and items."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.dictionary_store import DictionaryStore
from starcast.operators import ids
from starcast.plans.inputs import load_test_ratings, load_train_ratings
from starcast.plans.sql_fragments import SIDES, TEST, TRAIN
from starcast.sources.tables import read_table
from starcast.workspace import new_scratch_path

# CTEs that hash every id in both rating tables. A code point above U+FFFF counts as two UTF-16 code units.
_HASHES = """lines AS (SELECT * FROM train_ratings UNION ALL SELECT * FROM test_ratings),
code_units AS (
    SELECT id, flatten([CASE WHEN c < 65536 THEN [c] ELSE [55296 + (c - 65536) // 1024, 56320 + c % 1024] END
                        FOR c IN [unicode(id[i])::BIGINT FOR i IN range(1, length(id) + 1)]]) AS units
    FROM (SELECT user_id AS id FROM lines UNION SELECT item_id FROM lines)),
hashes AS (
    SELECT id, ((list_reduce([7] || units, lambda h, c: (h * 31 + c) % 4294967296) + 2147483648) % 4294967296
                - 2147483648)::INT AS id_hash
    FROM code_units)"""

_DICTIONARY = f"""{TRAIN}, {SIDES},
dictionary AS (
    SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INT AS idx
    FROM (SELECT DISTINCT side, id FROM sides))"""


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 32-bit hashes of the user and item ids to the training rows as keys."""
    encoded = ids.encode_ids(load_train_ratings(spark, data_dir))
    return encoded.withColumnsRenamed(
        {"user_idx": "user_hash", "item_idx": "item_hash"}
    )


ENCODE_IDS_SQL = f"""
WITH {TRAIN}, {_HASHES}
SELECT line_no, user_id, item_id, rating, u.id_hash AS user_hash, i.id_hash AS item_hash
FROM train JOIN hashes u ON u.id = user_id JOIN hashes i ON i.id = item_id"""


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash and decode the test ids, flagging rows that fail to round-trip because of a hash collision."""
    test = load_test_ratings(spark, data_dir)
    return ids.decode_ids(
        ids.encode_ids(test), ids.hash_dictionary(test), prefix="decoded_"
    ).selectExpr(
        "line_no",
        "user_idx AS user_hash",
        "item_idx AS item_hash",
        "decoded_user_id",
        "decoded_item_id",
        "decoded_user_id = user_id AND decoded_item_id = item_id AS restored",
    )


DECODE_IDS_SQL = f"""
WITH {TEST}, {_HASHES}
SELECT line_no, u.id_hash AS user_hash, i.id_hash AS item_hash,
       arg_max(user_id, line_no) OVER (PARTITION BY u.id_hash) AS decoded_user_id,
       arg_max(item_id, line_no) OVER (PARTITION BY i.id_hash) AS decoded_item_id,
       decoded_user_id = user_id AND decoded_item_id = item_id AS restored
FROM test JOIN hashes u ON u.id = user_id JOIN hashes i ON i.id = item_id"""


def id_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and item ids with colliding hashes across both rating tables."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_ratings", "test_ratings")
    )
    return ids.hash_collisions(train.union(test))


ID_HASH_COLLISIONS_SQL = f"""
WITH {_HASHES}
SELECT side, id, id_hash, count(*) OVER (PARTITION BY side, id_hash) AS n_ids, count(*) AS n_rows
FROM (SELECT 'user' AS side, user_id AS id FROM lines UNION ALL SELECT 'item', item_id FROM lines)
JOIN hashes USING (id)
GROUP BY side, id, id_hash QUALIFY n_ids > 1"""


def id_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store collision-free integer keys for all training users and items."""
    store = DictionaryStore(spark, output or new_scratch_path(spark, "dictionary"))
    store.start_from(load_train_ratings(spark, data_dir))
    return store.dictionary().selectExpr("side", "id", "int(idx) AS idx")


ID_DICTIONARY_SQL = f"WITH {_DICTIONARY} SELECT * FROM dictionary"


def extend_id_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed's new users and items to the stored dictionaries without changing existing keys."""
    store = DictionaryStore(spark, output or new_scratch_path(spark, "dictionary"))
    store.start_from(load_train_ratings(spark, data_dir))
    store.extend(read_table(spark, data_dir, "rating_feed"))
    return store.dictionary().selectExpr("side", "id", "int(idx) AS idx", "is_new")


EXTEND_ID_DICTIONARY_SQL = f"""
WITH {_DICTIONARY},
newcomers AS (
    SELECT side, id, min(event_id) AS first_event
    FROM (SELECT 'user' AS side, user_id AS id, event_id FROM rating_feed
          UNION ALL SELECT 'item', item_id, event_id FROM rating_feed)
    ANTI JOIN dictionary USING (side, id)
    WHERE id IS NOT NULL GROUP BY side, id)
SELECT side, id, idx, false AS is_new FROM dictionary
UNION ALL
SELECT side, id,
       ((SELECT count(*) FROM dictionary d WHERE d.side = n.side)
        + row_number() OVER (PARTITION BY side ORDER BY first_event) - 1)::INT,
       true
FROM newcomers n"""
