"""Tests that CSV export preserves line order and shuffles only when the source files' line ranges overlap."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.sources import csv_files
from tests.helpers import shuffled_columns

LAYOUTS = {
    "separate": ([range(n * n, (n + 1) ** 2) for n in range(12)], 0),
    "interleaved": ([range(n, 144, 12) for n in range(12)], 1),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_export_preserves_line_order(spark, spread_out, monkeypatch, tmp_path, layout):
    line_ranges, n_shuffles = LAYOUTS[layout]
    (tmp_path / "table").mkdir()
    for file_index, line_range in enumerate(reversed(line_ranges)):
        rows = [
            {
                "line_no": line_no,
                "user_id": f"u{line_no}",
                "item_id": "a,\nb",
                "rating": 3,
            }
            for line_no in reversed(line_range)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "table" / f"{file_index}.parquet"
        )
    written_dfs = []
    original_write = csv_files._write_rating_lines
    monkeypatch.setattr(
        csv_files,
        "_write_rating_lines",
        lambda *args: written_dfs.append(args[0]) or original_write(*args),
    )
    csv_files.export_ratings_csv(
        spark.read.parquet(f"{tmp_path}/table"), f"{tmp_path}/csv"
    )
    assert len(shuffled_columns(*written_dfs)) == n_shuffles
    numbered_df = csv_files.read_ratings_csv(
        spark, f"{tmp_path}/csv", line_numbers=True
    )
    for result in (
        numbered_df,
        csv_files.split_ratings_csv(spark, f"{tmp_path}/csv")[0],
    ):
        assert result.orderBy("line_no").drop("line_no").collect() == [
            (f"u{n}", "a,\nb", 3.0) for n in range(144)
        ]
