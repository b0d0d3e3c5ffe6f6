"""Replays of a table as a sequence of Parquet files, for driving file streams in tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_chunks(table_path: str, folder: str, n: int, order: list[str], first: int = 0,
                 last: int | None = None) -> list[str]:
    """Split the table (sorted by ``order``) into n files; write chunks first..last-1 into ``folder``.

    Files get increasing modification times, so a file stream reads them in order.
    """
    t = pq.read_table(table_path).sort_by([(c, "ascending") for c in order])
    size = -(-t.num_rows // n)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(first, n if last is None else last):
        part = t.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def table(table_path: str) -> pa.Table:
    return pq.read_table(table_path)


def write_frame_chunks(pdf, schema_of: str, folder: str, n: int, first: int = 0, last: int | None = None) -> None:
    """Write a pandas frame, in its row order and with the schema of file ``schema_of``, as n files."""
    t = pa.Table.from_pandas(pdf, preserve_index=False).cast(pq.read_schema(schema_of))
    size = -(-t.num_rows // n)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, n if last is None else last):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
