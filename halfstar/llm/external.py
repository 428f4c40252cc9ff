"""Arrays and priority queues that spill to local disk when they exceed their memory budget.

Spill files are anonymous temporary files in the executor's local directory and are cleaned up with the task.
They are never read outside the task, so losing an executor only loses that task's work.
"""

import os
import tempfile
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Bytes of temporary arrays allocated per item while processing a block.
WORKING_BYTES_PER_ITEM = 64
MAX_RUNS_IN_MEMORY = 48
SAMPLES_PER_RUN = 64


class Workspace:
    """Keeps each array or queue in memory up to ``memory_bytes`` and spills it to disk beyond that."""

    def __init__(self, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block = max(memory_bytes // WORKING_BYTES_PER_ITEM, 1)

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def spill(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Write the chunks to disk sequentially and return them as a single memory-mapped array."""
        with _create_spill_file() as file:
            for chunk in chunks:
                file.write(np.ascontiguousarray(chunk, dtype))
            file.flush()
            return (
                np.asarray(np.memmap(file, dtype, "r"))
                if file.tell()
                else np.empty(0, dtype)
            )


class SpillQueue:
    """External-memory priority queue backed by sorted runs, with batched push and pop.

    Items are the columns of a ``(2, n)`` int64 array: unique non-negative keys in row 0 and values in row 1.
    Items with keys up to a bound are merged into the *front* buffer; the rest stay in runs that are only read
    sequentially.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._front = np.empty((2, 0), np.int64)
        self._bound = -1
        self._arrivals: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []
        self._held_bytes = 0

    def push(self, items: np.ndarray) -> None:
        """Add a batch of items, which must be sorted by ascending key."""
        split_idx = items[0].searchsorted(self._bound, "right")
        if split_idx:
            self._front = _merge_runs([self._front, items[:, :split_idx]])
        if split_idx < items.shape[1]:
            self._arrivals.append(items[:, split_idx:])
            self._held_bytes += items.nbytes
        if (
            self._held_bytes > self._workspace.memory_bytes
            or len(self._in_memory) > MAX_RUNS_IN_MEMORY
        ):
            self._compact()

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` of the smallest items in key order. The result is empty only if the queue is."""
        if not self._front.size:
            self._refill(2 * count)
        return self._front[:, :count]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` items returned by :meth:`peek`."""
        self._front = self._front[:, count:]

    def _compact(self) -> None:
        run = _merge_runs(self._in_memory + self._arrivals)
        self._arrivals, self._in_memory, self._held_bytes = [], [run], run.nbytes
        if 2 * run.nbytes > self._workspace.memory_bytes:
            self._on_disk.append(
                self._workspace.spill(run, np.int64).reshape(run.shape)
            )
            self._in_memory, self._held_bytes = [], 0

    def _refill(self, count: int) -> None:
        """Move about ``count`` items to the front buffer, estimating the key bound by sampling each run's head."""
        if self._arrivals:
            self._in_memory.append(_merge_runs(self._arrivals))
            self._arrivals = []
        if not (self._in_memory or self._on_disk):
            return
        step = max(count // SAMPLES_PER_RUN, 1)
        sample = np.sort(
            np.concatenate(
                [
                    run[0, step - 1 : count : step]
                    for run in self._in_memory + self._on_disk
                ]
            )
        )
        self._bound = (
            sample[count // step - 1]
            if len(sample) >= count // step
            else np.iinfo(np.int64).max
        )
        heads = []
        for runs in (self._in_memory, self._on_disk):
            splits = [run[0].searchsorted(self._bound, "right") for run in runs]
            heads += [
                run[:, :split_idx] for run, split_idx in zip(runs, splits) if split_idx
            ]
            runs[:] = [
                run[:, split_idx:]
                for run, split_idx in zip(runs, splits)
                if split_idx < run.shape[1]
            ]
        self._front = _merge_runs(heads)
        self._bound = self._front[0, -1]


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    )


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    items = np.concatenate(runs, axis=1)
    return (
        items.take(items[0].argsort(kind="stable"), axis=1) if len(runs) > 1 else items
    )
