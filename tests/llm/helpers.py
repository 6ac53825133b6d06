"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.tables import SCHEMAS
from tests.helpers import assert_rows, make_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "doc id key row node digest words spans score position count n value label template region group kept place "
    "pii pages token_ids decoded lang_pred json original"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def words(n: int, seed: int) -> list[str]:
    """Generate ``n`` random words. Different seeds are unlikely to produce any of the same words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(n)
    ]


def random_text(n: int, seed: int) -> str:
    """Generate a string of ``n`` space-separated random words."""
    return " ".join(words(n, seed))


def replace_words(text: str, positions: Iterable[int], seed: int) -> str:
    """Replace the words at the given positions with random words."""
    tokens = text.split(" ")
    positions = list(positions)
    for position, word in zip(positions, words(len(positions), seed + 10**6)):
        tokens[position] = word
    return " ".join(tokens)


def assert_matches_corpus_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{input_dir}/{table_name}.parquet')"
            )
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())
