"""Helpers for supplying stream input and simulating failures."""

from pathlib import Path

from radiofleet.sources.schemas import TABLES
from radiofleet.sources.tables import stream_files
from tests.support.builders import append_parquet_file


def append_and_reopen_stream(spark, folder, table, rows):
    """Append rows to the source and reopen the stream, as a restarted job would."""
    return stream_files(
        spark,
        append_parquet_file(folder / table, table, rows),
        TABLES[table],
        files_per_batch=1,
    )


def delete_last_commit(checkpoint):
    """Delete the checkpoint's latest commit to simulate a crash just before it, so the batch is reprocessed."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def corrupt_files(files):
    """Overwrite Parquet files with invalid bytes so that any attempt to read them fails."""
    assert [file.write_bytes(b"spoiled for the test") for file in files]
