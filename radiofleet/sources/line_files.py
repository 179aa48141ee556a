"""Writer for large numbers of small text files on a mounted file system.

Without its native library, Hadoop spawns a process for every local file or directory it creates or renames, and the
Spark driver commits the files one at a time. For files of a few hundred lines, this overhead dominates the write.
Here, tasks write to a hidden staging directory and commit the files by renaming them once all have been written.
"""

import struct
import sys
import tempfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.sources.location import TemporaryFolder
from radiofleet.sources.scratch import materialize, scratch_scope

_MOVES_SCHEMA = "staged STRING, target STRING"
_CHECKSUM_BLOCK_BYTES = 512

PathBuilder = Callable[[str | None, int], str]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )


def _write_staging_files(
    batches: Iterator[pa.RecordBatch],
    staging: str,
    header: bytes,
    path_of: PathBuilder,
    lines_per_file: int,
) -> Iterator[pa.RecordBatch]:
    attempt_dir = tempfile.mkdtemp(dir=staging)
    moves = []
    for key, rows in groupby(_iter_rows(batches), itemgetter(0)):
        lines = map(itemgetter(1), rows)
        for file_index, first_line in enumerate(lines):
            staged_path = f"{attempt_dir}/{len(moves)}"
            with open(staged_path, "wb") as file:
                file.writelines(
                    chain([header, first_line], islice(lines, lines_per_file - 1))
                )
            moves.append({"staged": staged_path, "target": path_of(key, file_index)})
    if moves:
        yield pa.RecordBatch.from_pylist(moves)


def _refresh_checksum(path: Path) -> None:
    """Rewrite the file's ``.crc`` sidecar if it exists, because Hadoop refuses to read a file with a stale checksum."""
    checksum_path = path.with_name(f".{path.name}.crc")
    if checksum_path.exists():
        with path.open("rb") as file:
            checksums = [
                zlib.crc32(block)
                for block in iter(partial(file.read, _CHECKSUM_BLOCK_BYTES), b"")
            ]
        checksum_path.write_bytes(
            struct.pack(
                f">4sI{len(checksums)}I", b"crc", _CHECKSUM_BLOCK_BYTES, *checksums
            )
        )


def _commit_staged_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for source, relative_path in _iter_rows(batches):
        staged_path = Path(source)
        target_path = Path(folder, relative_path)
        # An earlier attempt of this task may already have moved the file.
        if staged_path.exists() or not target_path.exists():
            target_path.parent.mkdir(parents=True, exist_ok=True)
            staged_path.replace(target_path)
        _refresh_checksum(target_path)
    return iter(())


def write_line_files(
    lines_df: DataFrame,
    folder: str,
    header: str,
    path_of: PathBuilder,
    lines_per_file: int = sys.maxsize,
) -> None:
    """Write the ``line`` values of each ``key`` to text files that start with ``header``.

    A key's rows must be contiguous and sorted within one partition. Lines and header must include their terminators.
    Files are written to ``path_of(key, file_index)`` under ``folder``, which must be mounted on every executor.
    Each file is committed atomically, and only after all lines have been staged successfully.
    """
    staging = TemporaryFolder(lines_df.sparkSession, f"file:{folder}", hidden=True)
    stage_files = partial(
        _write_staging_files,
        staging=staging.mounted_path(),
        header=header.encode(),
        path_of=path_of,
        lines_per_file=lines_per_file,
    )
    try:
        with scratch_scope():
            moves_df = materialize(
                lines_df.select("key", F.col("line").cast("binary")).mapInArrow(
                    stage_files, _MOVES_SCHEMA
                )
            )
            moves_df.mapInArrow(
                partial(_commit_staged_files, folder=folder), _MOVES_SCHEMA
            ).write.format("noop").mode("append").save()
    finally:
        staging.remove()
