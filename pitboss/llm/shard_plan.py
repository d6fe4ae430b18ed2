"""Best-fit-decreasing bin packing (Johnson, 1973) over a histogram of group sizes.

The best-fitting bin for a group is also the best fit for the next group of the same size, until it runs out of space.
Groups of equal size can therefore be assigned in runs, with exactly the same result as assigning them one at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pitboss.llm.search_tree import SearchTree

# The search for the minimum capacity stops at a relative tolerance of 1 / _CAPACITY_PRECISION.
_CAPACITY_PRECISION = 100_000


class ShardRun(NamedTuple):
    """Assigns groups ``first`` through ``last`` (zero-based, inclusive) of a given ``size`` to ``shard``."""

    size: int
    first: int
    last: int
    shard: int


class ShardPlan(NamedTuple):
    """A bin-packing result: the shard capacity, the shard count and the runs assigned to the shards."""

    capacity: int
    shards: int
    runs: list[ShardRun]


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> ShardPlan:
    """Assign each group, largest first, to the fullest shard that can hold it, opening a new shard if none can.

    ``histogram`` maps each positive size to its group count. Ties go to the shard that was opened first.
    Groups are never split, so a group that exceeds the capacity gets a dedicated shard.
    """
    open_shards = SearchTree()
    num_shards = 0
    runs = []
    for size in sorted(histogram, reverse=True):
        num_assigned = 0
        while num_assigned < histogram[size]:
            free_space, shard = open_shards.take_ceiling((size, 0)) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            run_length = min(histogram[size] - num_assigned, free_space // size)
            runs.append(
                ShardRun(size, num_assigned, num_assigned + run_length - 1, shard)
            )
            num_assigned += run_length
            if free_space > run_length * size:
                open_shards.add((free_space - run_length * size, shard))
    return ShardPlan(capacity, num_shards, runs)


def plan_balanced_shards(histogram: Mapping[int, int], max_shards: int) -> ShardPlan:
    """Balance shard sizes by searching for the smallest capacity that needs at most ``max_shards`` shards.

    Uses exponential search from a lower bound, followed by binary search (Coffman, Garey and Johnson, 1978).
    """
    infeasible_capacity = _capacity_lower_bound(histogram, max_shards) - 1
    tolerance = step = max(1, infeasible_capacity // _CAPACITY_PRECISION)
    while (
        best_plan := best_fit_decreasing(histogram, infeasible_capacity + step)
    ).shards > max_shards:
        infeasible_capacity = best_plan.capacity
        step = 2 * step
    while best_plan.capacity - infeasible_capacity > tolerance:
        candidate_plan = best_fit_decreasing(
            histogram, (infeasible_capacity + best_plan.capacity) // 2
        )
        if candidate_plan.shards > max_shards:
            infeasible_capacity = candidate_plan.capacity
        else:
            best_plan = candidate_plan
    return best_plan


def _capacity_lower_bound(histogram: Mapping[int, int], num_shards: int) -> int:
    """Return the mean size of the remaining shards, rounded up, after each larger group gets a dedicated shard."""
    total_size = sum(size * count for size, count in histogram.items())
    for size in sorted(histogram, reverse=True):
        if size * num_shards <= total_size:
            break
        total_size = total_size - size * histogram[size]
        num_shards = num_shards - histogram[size]
    return max(1, -(-total_size // num_shards))
