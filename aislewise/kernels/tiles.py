"""Split a task's input rows into tile operands. Each row belongs to one ``side`` of a tile."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Kernel = Callable[..., Iterator[pa.RecordBatch]]


def split_sides(
    columns: Sequence[list[str]], batches: Iterable[pa.RecordBatch]
) -> list[pa.Table]:
    """Return one table per side, with that side's ``columns``. The wide input batches are released one at a time."""
    sides: list[list[pa.RecordBatch]] = [[] for _ in columns]
    for batch in batches:
        for side, names in enumerate(columns):
            sides[side].append(
                batch.select(names).filter(pc.equal(batch["side"], side))
            )
    return [pa.Table.from_batches(side) for side in sides]


def run_in_slices(
    prepare: Callable[[pa.Table], Kernel],
    columns: Sequence[list[str]],
    slices: int,
    batches: Iterable[pa.RecordBatch],
    most_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Run each tile's kernel on rows sorted by ``turn``, which numbers a tile's right side first, then its slices."""
    prepared_tile, kernel = None, None
    for turn, group in groupby(
        _split_by_turn(batches), lambda batch: batch["turn"][0].as_py()
    ):
        tile, slice_number = divmod(turn, slices + 1)
        if slice_number == 0:
            del kernel
            prepared_tile = tile
            kernel = prepare(pa.Table.from_batches(group).select(columns[1]))
        elif tile == prepared_tile:
            for chunk in (
                [group] if most_rows is None else chunk_batches(group, most_rows)
            ):
                left, _, *extra = split_sides(columns, chunk)
                if len(left):
                    yield from kernel(left, *extra)
        pa.default_memory_pool().release_unused()


def chunk_batches(
    batches: Iterable[pa.RecordBatch], most_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Regroup batches into chunks of at most ``most_rows`` rows, preserving row order."""
    chunk, remaining = [], most_rows
    for batch in batches:
        while len(batch) > remaining:
            yield [*chunk, batch[:remaining]]
            chunk = []
            batch = batch[remaining:]
            remaining = most_rows
        chunk.append(batch)
        remaining -= len(batch)
    yield chunk


def _split_by_turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(batch["turn"], prepend=-1)), len(batch)]
        ):
            yield batch[start:stop]
