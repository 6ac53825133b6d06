import pytest
from pyspark.errors import PySparkException

from starcast.operators import ids
from starcast.operators.ratings import (
    get_latest_ratings,
    collect_rating_blocks,
    collect_rating_histories,
    to_ratings,
)
from tests.helpers import assert_rows, make_df, make_ratings_df

# Synthetic rows; all but the first two are deliberately invalid.
RAW_RATINGS = [
    ("007", "a", "4", "extra"),
    ("u", "b", "3.5", None),
    (None, "a", "1", None),
    ("u", "a", None, None),
    ("u", "a", "x", None),
    ("u", "a", "NaN", None),
]


@pytest.fixture
def raw(spark):
    return make_df(
        spark, RAW_RATINGS, "rating string, who string, what string, note string"
    )


def test_columns_are_resolved_by_position_not_name(raw):
    assert_rows(to_ratings(raw, "drop"), [("007", "a", 4.0), ("u", "b", 3.5)])


def test_keep_mode_retains_invalid_rows_with_nulls(raw):
    assert [row.rating for row in to_ratings(raw, "keep").collect()] == [
        4.0,
        3.5,
        1.0,
        None,
        None,
        None,
    ]


def test_invalid_row_raises_even_on_count(raw):
    with pytest.raises(PySparkException, match="invalid rating row"):
        to_ratings(raw).count()


def test_too_few_columns_raises(raw):
    with pytest.raises(ValueError, match="a user, an item and a rating"):
        to_ratings(raw.select("who", "what"))


def test_deduplication_keeps_last_line_or_highest_rating_if_unordered(spark):
    train = make_ratings_df(spark, [("u", "A", 5), ("u", "A", 1)])
    assert_rows(get_latest_ratings(train), [("u", "A", 1, 2, 2)])
    assert_rows(get_latest_ratings(train, order_col=None), [("u", "A", 5, 2)])


@pytest.mark.parametrize("by", ["user_id", "item_id"])
def test_concatenated_blocks_match_rating_histories(spark, spread_out, by):
    train = make_ratings_df(
        spark, [(f"u{n * n % 7}", f"i{n % 2 * n % 5}", n % 5) for n in range(100)]
    )
    histories = {}
    for block in (
        collect_rating_blocks(train, by, block_size=8).orderBy("block_no").collect()
    ):
        assert len(
            histories.setdefault(block[by], [])
        ) == 8 * block.block_no and block.n == len(block.history)
        histories[block[by]] += block.history
    assert histories == {
        row[by]: row.history for row in collect_rating_histories(train, by).collect()
    }


def test_dictionary_encoding_round_trips_despite_hash_collisions(spark, spread_out):
    train = make_ratings_df(
        spark, [("Aa", "2", 1), ("BB", "10", 2), ("2", "BB", 3), ("", "Aa", 4)]
    )
    dictionary = ids.id_dictionary(train)
    encoded_df = ids.encode_ids(train, dictionary).select(
        "line_no", "user_idx", "item_idx", "rating"
    )
    assert_rows(encoded_df, [(1, 2, 1, 1), (2, 3, 0, 2), (3, 1, 3, 3), (4, 0, 2, 4)])
    assert_rows(ids.decode_ids(encoded_df, dictionary).select(train.columns), train)

    hashed_df = ids.encode_ids(train).drop("user_id", "item_id")
    decoded_df = ids.decode_ids(hashed_df, ids.hash_dictionary(train)).select(
        "line_no", "user_id"
    )
    assert_rows(decoded_df, [(1, "BB"), (2, "BB"), (3, "2"), (4, "")])
