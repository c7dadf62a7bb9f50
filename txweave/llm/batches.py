"""Helpers for functions that work on streams of Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 512, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``rows`` rows and ``size`` bytes, which bounds what is unpacked at once.

    A single row beyond ``size`` is a slice of its own.
    """
    for batch in batches:
        parts = [batch.slice(start, rows) for start in reversed(range(0, batch.num_rows, rows))]
        while parts:
            part = parts.pop()
            if part.num_rows > 1 and part.nbytes > size:
                half = part.num_rows // 2
                parts += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def texts(column: pa.Array) -> list[str]:
    """The strings of a column; null counts as empty."""
    return column.fill_null("").to_pylist()


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``keys`` so that no run of equal keys is cut.

    Each table holds one or more whole runs. Only the run at the end of a batch
    is held back, so memory follows the longest run, not the partition.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and any(held[-1][k][-1] != table[k][0] for k in keys):
            yield pa.concat_tables(held)
            held = []
        same = np.ones(table.num_rows, bool)
        for k in keys:
            last, column = table[k][-1], table[k].combine_chunks()
            same &= np.asarray(pc.equal(column, last).fill_null(False) if last.is_valid else column.is_null())
        changes = np.flatnonzero(~same)
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield pa.concat_tables([*held, table.slice(0, cut)])
            held = []
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held)
