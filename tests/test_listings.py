"""Tests for directory listing, which runs on the driver for narrow trees and on executors for wide ones."""

import pytest

from firmpanel.sources.files import list_folder
from tests.builders import write_files
from tests.comparing import assert_rows_equal


def make_file_tree(n_sources: int) -> dict[str, bytes]:
    files = {"top.zip": b"a", "year=2024/_SUCCESS": b""}
    for i in range(n_sources):
        partition_dir = f"year=2024/month={i % 3 + 1}/source_tag=выпуск {i}%[a]"
        files |= {
            f"{partition_dir}/part.parquet": b"x" * i,
            f"{partition_dir}/.work/deep/_rest": b"",
        }
    return files


@pytest.mark.parametrize("n_sources", [0, 5, 80])
def test_lists_each_file_exactly_once(spark, tmp_path, n_sources):
    files = make_file_tree(n_sources)
    root_dir = write_files(tmp_path, files)
    (tmp_path / "empty").mkdir()
    assert_rows_equal(
        list_folder(spark, f"{root_dir}/", recursive=True).select(
            "name", "uri", "size_bytes"
        ),
        [
            (name, f"file:{root_dir}/{name}", len(content))
            for name, content in files.items()
        ],
    )
    assert_rows_equal(list_folder(spark, root_dir).select("name"), [("top.zip",)])


def test_wide_tree_is_listed_eagerly_on_executors(spark, tmp_path, capsys):
    files = make_file_tree(80)
    listing_df = list_folder(spark, write_files(tmp_path, files), recursive=True)
    write_files(tmp_path, {f"{name}.late": b"" for name in files})
    assert_rows_equal(listing_df.select("name"), [(name,) for name in files])
    listing_df.explain()
    assert "Scan ExistingRDD" in capsys.readouterr().out


def test_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_folder(spark, tmp_path / "missing", recursive=True)
