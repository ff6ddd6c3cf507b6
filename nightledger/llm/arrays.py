"""NumPy helpers for the work inside one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, one to one, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray | list[int]) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges ``start .. start + length - 1``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The ``offsets_of`` the runs in which all ``columns`` stay the same."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    offsets = find_run_offsets(ordered)
    return ordered[offsets[:-1]], offsets[1:] - offsets[:-1]


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][filled], dtype=sums.dtype
    )
    return sums


def find_matches(known: ArrayLike, values: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are among the distinct ``known`` ones, and where those are."""
    places = pc.index_in(
        values, known if isinstance(known, pa.ChunkedArray) else pa.array(known)
    )
    return (
        places.is_valid().to_numpy(zero_copy_only=False),
        places.drop_null().to_numpy(),
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def unpack_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the values of lists of numbers; a null list counts as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy()
