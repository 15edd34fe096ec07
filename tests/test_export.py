"""Test that a complete model stays readable after any failure during an overwrite."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from kinrec import read_neighbors, write_neighbors
from kinrec.sources.export import list_previous_exports, export, export_tables
from kinrec.sources.files import Folder


class SimulatedCrash(BaseException):
    """Simulated process termination, after which no further renames happen."""


def model(spark, version: int):
    return spark.range(40).selectExpr(
        "id", f"{version}L neighbor_id", "1 rank", "1d similarity", "1d weight"
    )


def read_version(spark, path) -> int:
    ((version, n_lists),) = (
        read_neighbors(spark, path).groupBy("neighbor_id").count().collect()
    )
    assert n_lists == 40
    return version


@pytest.fixture
def path(spark, tmp_path) -> Path:
    write_neighbors(model(spark, 1), tmp_path / "my model")
    return tmp_path / "my model"


def test_commit_uses_two_renames_regardless_of_file_count(spark, path, monkeypatch):
    rename_calls, original_rename = [], Folder.rename
    monkeypatch.setattr(
        Folder,
        "rename",
        lambda *folders: rename_calls.append(folders) or original_rename(*folders),
    )
    export(spark.range(0, 30, 1, 30), path)
    assert (
        len(rename_calls) == 2
        and len(list(path.glob("part-*")))
        == 30
        == spark.read.parquet(str(path)).count()
    )
    assert [
        read_version(spark, folder) for folder in list_previous_exports(spark, path)
    ] == [1]


def test_failed_job_leaves_all_output_paths_unchanged(spark, path, tmp_path):
    lines = spark.range(9).select(col("id").cast("string"))
    with pytest.raises(PySparkException):
        export_tables(
            {
                path: lines,
                tmp_path / "lists": lines.filter("assert_true(id < 5) IS NULL"),
            },
            "text",
        )
    assert read_version(spark, path) == 1 and not (tmp_path / "lists").exists()


@pytest.mark.parametrize("failing", [0, 1])
def test_failed_rename_is_rolled_back_for_all_readers(
    spark, path, monkeypatch, failing
):
    call_counter = iter(range(9))
    original_rename = Folder.rename

    def flaky_rename(source, destination):
        if next(call_counter) == failing:
            raise OSError("refused")
        original_rename(source, destination)

    monkeypatch.setattr(Folder, "rename", flaky_rename)
    with pytest.raises(OSError, match="refused"):
        write_neighbors(model(spark, 2), path)
    assert read_version(spark, path) == 1 and spark.read.text(str(path)).count() == 40


@pytest.mark.parametrize("files_moved", range(0, 11, 2))
def test_crash_during_non_atomic_rename_leaves_complete_model(spark, path, files_moved):
    remaining_moves = iter(range(files_moved))

    def move_files(source, destination):
        source, destination = (
            Path(urlparse(folder.location).path) for folder in (source, destination)
        )
        for file in sorted(source.iterdir(), key=lambda file: file.name.lstrip(".")):
            if next(remaining_moves, None) is None:
                raise SimulatedCrash
            destination.mkdir(exist_ok=True)
            shutil.move(file, destination)
        source.rmdir()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "rename", move_files)
        write_neighbors(model(spark, 2), path)
    assert read_version(spark, path) in (1, 2)
    write_neighbors(model(spark, 3), path)
    assert read_version(spark, path) == 3 and spark.read.text(str(path)).count() == 40


def test_rejects_model_with_missing_file(spark, path):
    max(path.glob("part-*"), key=lambda file: file.stat().st_size).unlink()
    with pytest.raises(OSError, match="lost some of the files"):
        read_neighbors(spark, path)
