"""Export DataFrames as plain folders of files at a given path, for consumers that do not use a store.

Data is staged next to the target path in ``_<name>.exports/<time>/next``, with each task committing its own files. A
completion marker (``SEAL``) recording the total size is written last. The commit takes two folder renames regardless
of file count: the target moves to ``previous``, then ``next`` moves to the target. The target therefore never mixes
old and new files, and nothing is deleted.

A failed commit is rolled back. If the process crashes between the renames, or during a non-atomic rename on an object
store, ``locate`` finds a complete export, and the next export to the same path repairs the target.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kinrec.sources.files import Folder

SEAL, SEAL_BYTES = "_EXPORT", 20
NEXT, PREVIOUS = "next", "previous"
# Staged output is not read until the completion marker exists, so tasks can commit files without the driver.
COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` as part files to ``path``, which must be new, empty or a previous export."""
    export_tables({path: df}, file_format)


def export_tables(
    tables: Mapping[str, DataFrame], file_format: str = "parquet"
) -> None:
    """Export tables keyed by path. All are staged before any is committed, and a failure rolls them all back."""
    targets = [_ExportTarget(df.sparkSession, path) for path, df in tables.items()]
    for target in targets:
        target.require_exportable()
    runs = [
        target.stage(df, file_format) for target, df in zip(targets, tables.values())
    ]
    completed_renames = []
    try:
        for target, run in zip(targets, runs):
            for source, destination in (
                (target.folder, run / PREVIOUS),
                (run / NEXT, target.folder),
            ):
                if source.exists():
                    source.rename(destination)
                    completed_renames.append((source, destination))
    except BaseException:
        for source, destination in reversed(completed_renames):
            destination.rename(source)
        raise


def require_exportable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than a previous export."""
    _ExportTarget(spark, path).require_exportable()


def locate(spark: SparkSession, path: str) -> str:
    """Return the export's read location: ``path``, or a complete copy if a commit was interrupted.

    Raises ``OSError`` if exported files are missing.
    """
    target = _ExportTarget(spark, path)
    for folder in (target.folder, *target.unfinished()):
        if _is_complete_export(folder):
            return folder.location
    if SEAL in target.folder:
        raise OSError(
            f"{target.folder.location} has lost some of the files that were exported to it"
        )
    return target.folder.location


def list_previous_exports(spark: SparkSession, path: str) -> list[str]:
    """List superseded or unfinished export folders for ``path``, oldest first, for use by a retention policy."""
    target = _ExportTarget(spark, path)
    current_location = locate(spark, path)
    folders = (run / name for run in target.runs() for name in run.names())
    return [
        folder.location for folder in folders if folder.location != current_location
    ]


class _ExportTarget:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        parent, _, name = self.folder.location.rpartition("/")
        self._history = Folder(spark, f"{parent}/_{name}.exports")

    def runs(self) -> list[Folder]:
        return [self._history / name for name in self._history.names()]

    def unfinished(self) -> list[Folder]:
        """Return ``previous`` and ``next`` for each commit started since the last completed one, newest first."""
        folders = []
        for run in reversed(self.runs()):
            if NEXT not in run:
                break
            if PREVIOUS in run or SEAL in run / NEXT:
                folders += [run / PREVIOUS, run / NEXT]
        return folders

    def require_exportable(self) -> None:
        names = self.folder.names()
        is_partial_commit = (
            all(name.startswith(("part-", "_")) for name in names) and self.unfinished()
        )
        if names and SEAL not in names and not is_partial_commit:
            raise FileExistsError(
                f"{self.folder.location} holds files that are not an export"
            )

    def stage(self, df: DataFrame, file_format: str) -> Folder:
        run = (
            self._history
            / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        staging_dir = run / NEXT
        df.write.format(file_format).options(**COMMITTER_V2_OPTIONS).save(
            staging_dir.location
        )
        staging_dir.create_text(SEAL, str(staging_dir.size()).zfill(SEAL_BYTES))
        return run


def _is_complete_export(folder: Folder) -> bool:
    return SEAL in folder and folder.size() >= int(folder.read_text(SEAL)) + SEAL_BYTES
