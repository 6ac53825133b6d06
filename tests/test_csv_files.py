import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starcast.cli import main
from starcast.jobs.holdout import run_holdout
from starcast.operators.baselines import cold_start_predictions
from starcast.operators.uploads import (
    InvalidRatingFile,
    parse_rating_lines,
    validate_rating_files,
)
from starcast.session import session_settings
from starcast.sources.csv_files import (
    read_predictions,
    read_ratings_csv,
    split_ratings_csv,
    write_predictions,
    write_ratings_csv,
)
from tests.awkward_tables import EDGE_CASE_IDS
from tests.helpers import assert_rows, make_df

# Synthetic files with a duplicate (user, item) pair and deliberately incomplete lines.
TRAIN_CSV = "who,what,stars,note\n2,a,5,x\n2,b,5,x\n10,a,4,x\n10,c,2,x\n2,b,1,x\n,a,3,x\n10,b,,x\n"
TEST_CSV = "u,i,r\r\n2,c,3\r\n10,z,4\r\nnew,z,5\r\n2,a,many\r\n"

# IDs that a CSV reader could misinterpret as a byte order mark, a null or an encoded ID.
EDGE_CASE_CSV_IDS = [
    "\ufeff",
    "\ufeffa",
    "\0",
    "a\0b",
    "\uffff",
    "\uffff%41",
    "%41+",
    "a\r",
]

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def write_text_file(directory, name, text):
    (directory / name).write_text(text)
    return str(directory / name)


def read_output_lines(output_dir):
    lines = []
    for part_file in sorted(Path(output_dir).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            lines += [
                (user, item, float(prediction))
                for user, item, prediction in csv.reader(file)
            ]
    return lines


@pytest.fixture
def job_paths(tmp_path):
    return [
        write_text_file(tmp_path, "train.csv", TRAIN_CSV),
        write_text_file(tmp_path, "test.csv", TEST_CSV),
        f"{tmp_path}/out",
    ]


def test_numeric_ids_are_read_verbatim_unless_schema_is_inferred(spark, tmp_path):
    path = write_text_file(tmp_path, "r.csv", "a,b,c,d\n007,a,4,extra\n")
    assert_rows(read_ratings_csv(spark, path), [("007", "a", 4.0)])
    assert_rows(read_ratings_csv(spark, path, infer_schema=True), [("7", "a", 4.0)])


def test_incomplete_line_raises_by_default(spark, tmp_path):
    with pytest.raises(PySparkException, match="invalid rating row"):
        read_ratings_csv(spark, write_text_file(tmp_path, "r.csv", TRAIN_CSV)).collect()


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for name, line_range in (
        ("a.csv", range(1, 40)),
        ("b.csv", range(40, 900)),
        ("c.csv", range(900, 1000)),
    ):
        write_text_file(
            tmp_path,
            name,
            "u,i,r\n" + "".join(f"u,i,{line_no}\n" for line_no in line_range),
        )
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        ratings = read_ratings_csv(spark, str(tmp_path), line_numbers=True)
    assert_rows(
        ratings.select("line_no", "rating"),
        [(line_no, float(line_no)) for line_no in range(1, 1000)],
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_predictions_are_sorted_across_files_and_round_trip(
    spark, spread_out, tmp_path, single_file
):
    rows = sorted(
        (user, item, 1 / (3 + len(item)))
        for user in EDGE_CASE_IDS
        for item in EDGE_CASE_IDS
    )
    predictions = make_df(
        spark, reversed(rows), "user_id string, item_id string, prediction double"
    )
    write_predictions(predictions, f"{tmp_path}/out", single_file)
    assert read_output_lines(tmp_path / "out") == rows
    assert (len(list(tmp_path.glob("out/part-*"))) == 1) == single_file
    expected = [(*row, position) for position, row in enumerate(rows, start=1)]
    assert_rows(read_predictions(spark, f"{tmp_path}/out"), expected, tolerance=0)


@pytest.mark.parametrize("single_file", [False, True])
def test_predictions_are_partitioned_by_model_and_sorted(
    spark, spread_out, tmp_path, single_file
):
    rows = [(model, str(n * 37 % 200), "i", 1.0) for n in range(200) for model in "ab"]
    predictions = make_df(
        spark,
        rows,
        "model_name string, user_id string, item_id string, prediction double",
    )
    write_predictions(predictions, f"{tmp_path}/out", single_file)
    for partition_dir in (tmp_path / "out/model_name=a", tmp_path / "out/model_name=b"):
        assert read_output_lines(partition_dir) == sorted(
            (str(n), "i", 1.0) for n in range(200)
        )
        assert (len(list(partition_dir.glob("part-*"))) == 1) == single_file


def test_upload_lines_are_parsed_without_trimming_or_coercion(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected = {
        '"a,b", c ,+5,"x, y"': ("a,b", " c ", 5, "ok"),
        '"say ""hi""",007,"-1"': ('say "hi"', "007", -1, "ok"),
        '"",i,3': (None, "i", 3, "missing_user"),
        '"u,i,3"': ("u,i,3", None, None, "missing_item"),
        "u,i,": ("u", "i", None, "missing_rating"),
        "u,i, 4": ("u", "i", None, "bad_rating"),
        "u,i,1234567890": ("u", "i", None, "bad_rating"),
        f'"{"x" * 100_000}",i,1': ("x" * 100_000, "i", 1, "ok"),
    }
    text = "\n \nheader\r\n" + "\r\n".join(expected)
    parsed = parse_rating_lines(make_df(spark, [(text,)], "csv_text string"))
    assert {row.line: row[1:] for row in parsed.collect()} == expected


def test_strict_validation_error_identifies_invalid_file(spark):
    files = make_df(
        spark,
        [(1, "h\nu,i,3"), (17, "h\nu,i,3\nu,i,three")],
        "file_id bigint, csv_text string",
    )
    assert (
        validate_rating_files(files.filter("file_id = 1"), strict=True).first().verdict
        == "accepted"
    )
    with pytest.raises(InvalidRatingFile, match="file 17 .* bad_rating"):
        validate_rating_files(files, strict=True)


def test_item_based_job_runs_from_cli(spark, job_paths, capsys):
    main(["item-based", *job_paths, "--weighting", "as_written", "--single-file"])
    run_dir = f"{job_paths[2]}/current"
    # User 2 rated 'a' once and 'b' twice. 'a' shares a rater with 'c'; 'b' does not, so it gets a weight of 4.
    assert read_output_lines(f"{run_dir}/predictions") == [
        ("10", "z", 3.0),
        ("2", "c", (5 + 2 * 4 * 1) / 9),
        ("new", "z", 2.5),
    ]
    rejected = spark.read.parquet(f"{run_dir}/rejected").select("input", "line_no")
    assert_rows(rejected, [("train", 6), ("train", 7), ("test", 4)])
    report = json.loads(Path(run_dir, "report.json").read_text())
    assert (report["n"], report["n_rejected_train"], report["n_rejected_test"]) == (
        3,
        2,
        1,
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[:5] == [
        ">=0 and <1: 0",
        ">=1 and <2: 2",
        ">=2 and <3: 1",
        ">=3 and <4: 0",
        ">4: 0",
    ]
    assert f"RMSE: {report['rmse']}" in stdout_lines


def test_rerun_overwrites_output_only_on_success(spark, job_paths):
    predictions_dir = f"{job_paths[2]}/current/predictions"
    main(["model-based", *job_paths, "--max-iter", "2"])
    first_output = read_output_lines(predictions_dir)
    with pytest.raises(ZeroDivisionError):
        run_holdout(spark, *job_paths, lambda train, test: 1 / 0)
    assert read_output_lines(predictions_dir) == first_output and len(first_output) == 3

    run_holdout(
        spark, *job_paths, lambda train, test: cold_start_predictions(test, train)
    )
    assert read_output_lines(predictions_dir) == [
        ("10", "z", 3.0),
        ("2", "c", 11 / 3),
        ("new", "z", 2.5),
    ]
    assert (
        spark.read.csv(
            job_paths[2], recursiveFileLookup=True, pathGlobFilter="*.csv"
        ).count()
        == 3
    )


def test_edge_case_ids_round_trip_through_ratings_csv_with_many_splits(spark, tmp_path):
    ids = EDGE_CASE_IDS + EDGE_CASE_CSV_IDS
    rows = [(user, item, 3.0) for user in ids for item in ids[::3]]
    write_ratings_csv(
        make_df(spark, rows, "user_id string, item_id string, rating double").coalesce(
            1
        ),
        f"{tmp_path}/r",
    )
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        ratings = read_ratings_csv(spark, f"{tmp_path}/r")
        assert (
            len(ratings.inputFiles()) == 1
            and ratings.selectExpr("spark_partition_id()").distinct().count() > 5
        )
        assert_rows(ratings, rows)


@pytest.mark.parametrize(
    "ids",
    [EDGE_CASE_CSV_IDS[:2], EDGE_CASE_CSV_IDS[2:], EDGE_CASE_IDS + EDGE_CASE_CSV_IDS],
)
def test_edge_case_ids_round_trip_through_predictions_csv(spark, tmp_path, ids):
    rows = [(id_value, id_value, 1.5) for id_value in ids]
    write_predictions(
        make_df(spark, rows, "user_id string, item_id string, prediction double"),
        f"{tmp_path}/out",
    )
    assert_rows(read_predictions(spark, f"{tmp_path}/out").drop("place"), rows)


def test_split_preserves_complete_row_order_and_reports_incomplete_line_numbers(
    spark, tmp_path
):
    input_dir = tmp_path / "odd name é%"
    input_dir.mkdir()
    for name, line_range in (
        ("a.csv", range(1, 40)),
        ("b 1.csv", range(40, 900)),
        ("c.csv", range(900, 1000)),
    ):
        write_text_file(
            input_dir,
            name,
            "u,i,r\n" + "".join(f"{'u' * (n % 100 > 0)},i,{n}\n" for n in line_range),
        )
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        complete, incomplete = split_ratings_csv(spark, str(input_dir))
    assert [row.rating for row in complete.orderBy("line_no").collect()] == [
        n for n in range(1000) if n % 100
    ]
    assert_rows(
        incomplete.select("line_no", "rating"),
        [(n, float(n)) for n in range(100, 1000, 100)],
    )
