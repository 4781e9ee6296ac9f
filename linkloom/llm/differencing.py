"""The largest differencing method for multiway number partitioning (Karmarkar and Karp, 1982).

A partial partition is a list of loads, one per non-empty part. Each step replaces the two partitions with
the largest spread by their merge, pairing the heaviest part of one with the lightest of the other.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from linkloom.llm.arrays import find_roots


class DifferencingResult(NamedTuple):
    """The ``loads`` of each remaining partial partition, keyed by the index of one of its inputs.

    For each load in the flattened input, ``homes`` gives its partition's key and ``parts`` its part index.
    """

    loads: dict[int, list[int]]
    homes: np.ndarray
    parts: np.ndarray


def partition_by_differencing(
    partials: Sequence[Sequence[int]], num_parts: int, finish: bool = True
) -> DifferencingResult:
    """Merge partial partitions of up to ``num_parts`` loads each into one.

    If ``finish`` is false, a partition whose spread exceeds all the others combined is deferred, to be merged
    with similar ones later. Each deferral at least halves the total spread, so at most 64 remain.
    """
    member_ids = count()
    # Each non-empty part is stored as (load, smallest member id).
    partitions = [sorted(zip(loads, member_ids)) for loads in partials]
    parents = list(range(next(member_ids)))

    def make_heap_entry(index: int) -> tuple[int, int]:
        partition = partitions[index]
        return (partition[0][0] if len(partition) == num_parts else 0) - partition[-1][
            0
        ], index

    heap = sorted(map(make_heap_entry, range(len(partitions))))
    remaining = []
    total_spread = -sum(neg_spread for neg_spread, _ in heap)
    while heap:
        neg_spread, first = heapq.heappop(heap)
        total_spread += neg_spread
        if not heap or (not finish and -neg_spread > total_spread):
            remaining.append(first)
            continue
        other_neg_spread, second = heapq.heappop(heap)
        smaller, larger = sorted(
            (first, second), key=lambda index: len(partitions[index])
        )
        _merge_partitions(partitions[smaller], partitions[larger], num_parts, parents)
        heapq.heappush(heap, merged_entry := make_heap_entry(larger))
        total_spread += other_neg_spread - merged_entry[0]

    assignments = np.zeros((len(parents), 2), np.int64)
    for index in remaining:
        for part, (_, member) in enumerate(partitions[index]):
            assignments[member] = index, part
    loads = {index: [load for load, _ in partitions[index]] for index in remaining}
    return DifferencingResult(
        loads, *assignments[find_roots(np.array(parents, np.int64))].T
    )


def _merge_partitions(
    source: list[tuple[int, int]],
    target: list[tuple[int, int]],
    num_parts: int,
    parents: list[int],
) -> None:
    """Fill empty target slots with the heaviest source parts, and merge the lightest of both in opposite order."""
    num_merges = max(0, len(source) + len(target) - num_parts)
    for i, (load, member) in enumerate(reversed(target[:num_merges])):
        other_load, other_member = source[i]
        parents[max(member, other_member)] = min(member, other_member)
        source[i] = load + other_load, min(member, other_member)
    del target[:num_merges]
    while source:
        insort(target, source.pop())
