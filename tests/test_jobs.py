import itertools
import shutil

import pyarrow.parquet as pq
import pytest

from starcast.cli import main
from starcast.jobs import warm_start
from starcast.jobs.dictionary_store import DictionaryStore
from starcast.jobs.upload_store import UploadStore
from starcast.operators.similarity import item_pearson
from starcast.plans.catalog import QUERIES
from starcast.plans.ids import EXTEND_ID_DICTIONARY_SQL
from starcast.plans.inputs import load_stored_model, load_train_ratings
from starcast.sources.outputs import InputChangedError
from starcast.sources.tables import read_table
from starcast.sources.versions import read_published_table
from tests.helpers import assert_matches_sql, assert_rows, data_dir

RATINGS_SCHEMA = "user_id string, item_id string, rating int"


def make_overlapping_batches(df, column):
    """Split a DataFrame into out-of-order, overlapping and duplicate batches."""
    return [
        df.filter(f"{column} % 4 IN {remainders}")
        for remainders in ((3, 2), (0, 1, 2), (3, 2))
    ]


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "rating_feed")


@pytest.fixture
def train(spark, awkward_dir):
    return load_train_ratings(spark, awkward_dir)


def test_dictionary_extend_is_idempotent(spark, awkward_dir, train, feed, tmp_path):
    store = DictionaryStore(spark, str(tmp_path))
    store.start_from(train)
    for events_df in (feed.filter("event_id < 9"), feed, feed):
        store.extend(events_df)
    assert_matches_sql(store.dictionary(), EXTEND_ID_DICTIONARY_SQL, awkward_dir)


def test_repeated_ingest_loads_only_new_files(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for filename, content in (
        ("a.csv", "h\nu,i,5\nu,,1"),
        ("b.csv", "h\nv,i,2"),
        ("b.csv", "h\nv,i,2"),
    ):
        (input_dir / filename).write_text(content)
        main(["ingest", str(input_dir), f"{tmp_path}/store"])
    store = UploadStore(spark, f"{tmp_path}/store")
    assert_rows(store.ratings().drop("file"), [("u", "i", 5), ("v", "i", 2)])
    (rejected,) = store.quarantine().collect()
    assert rejected.file.endswith("/a.csv") and (rejected.line, rejected.status) == (
        "u,,1",
        "missing_item",
    )
    assert capsys.readouterr().out.endswith("ratings: 2\nquarantined lines: 1\n")


def test_warm_start_resumes_after_last_completed_iteration(
    spark, awkward_dir, train, tmp_path, monkeypatch
):
    stored_model = load_stored_model(spark, awkward_dir)
    uninterrupted = warm_start.continue_training(
        train, stored_model, f"{tmp_path}/straight", iterations=2
    )
    original_refit_side = warm_start.refit_side
    refit_keys = []

    def fail_on_fourth_call(ratings, key, *args):
        refit_keys.append(key)
        if len(refit_keys) == 4:
            raise InterruptedError
        return original_refit_side(ratings, key, *args)

    monkeypatch.setattr(warm_start, "refit_side", fail_on_fourth_call)
    with pytest.raises(InterruptedError):
        warm_start.continue_training(
            train, stored_model, f"{tmp_path}/stopped", iterations=2
        )
    resumed = warm_start.continue_training(
        train, stored_model, f"{tmp_path}/stopped", iterations=2
    )
    assert refit_keys[4:] == ["user_id", "item_id"]
    assert_rows(resumed.users, uninterrupted.users)
    assert_rows(resumed.items, uninterrupted.items)


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "item_based_cf_report" in capsys.readouterr().out
    main(["query", "error_histogram", awkward_dir, "--output", str(tmp_path)])
    assert ">=0 and <1" in capsys.readouterr().out
    assert read_published_table(spark, str(tmp_path)).count() == 20


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("id_dictionary", "train_ratings"),
    ],
)
def test_resume_with_changed_input_raises(spark, awkward_dir, tmp_path, name, table):
    old_input_dir = shutil.copytree(awkward_dir, tmp_path / "earlier")
    pq.write_table(
        pq.read_table(f"{awkward_dir}/{table}.parquet")[:5],
        old_input_dir / f"{table}.parquet",
    )
    QUERIES[name].run(spark, str(old_input_dir), output=f"{tmp_path}/out")
    with pytest.raises(InputChangedError, match="choose a new folder"):
        QUERIES[name].run(spark, awkward_dir, output=f"{tmp_path}/out")
