"""Bin packing on a size histogram, so cost scales with bin capacity rather than item count."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern of ordered (size, count) `items`, shared by `bins` identical bins."""

    items: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return the bins guaranteed to appear in some optimal packing, and the remaining items.

    One pattern for an item's bin dominates another if the other can be partitioned into subsets
    that each fit in place of one of its items (Martello and Toth, "Lower bounds and reduction
    procedures for the bin packing problem", 1990). Patterns of up to three items are tested.
    Removing items only removes alternatives, so a dominant pattern is repeated as many times as
    the remaining items allow.
    """
    remaining, fixed_patterns, changed = +Counter(histogram), [], True
    while changed:
        changed = False
        for size in sorted(remaining, reverse=True):
            while remaining[size]:
                dominant_items = _find_dominant_items(
                    remaining - Counter([size]), capacity - size
                )
                if dominant_items is None:
                    break
                item_counts = Counter((size, *dominant_items))
                num_bins = min(
                    remaining[item] // count for item, count in item_counts.items()
                )
                remaining -= Counter(
                    {item: count * num_bins for item, count in item_counts.items()}
                )
                fixed_patterns.append(BinPattern(tuple(item_counts.items()), num_bins))
                changed = True
    return fixed_patterns, remaining


def _find_dominant_items(candidates: Counter, residual: int) -> tuple[int, ...] | None:
    """Return the dominant items for the `residual` capacity, or None if tests are inconclusive."""
    # No dominance test uses more than three items, so three of each size are sufficient.
    items = [
        size
        for size in sorted(candidates)
        if size <= residual
        for _ in range(min(candidates[size], 3))
    ]
    if not items:
        return ()
    largest = items[-1]
    if largest == residual or len(items) == 1 or sum(items[:2]) > residual:
        return (largest,)
    if len(items) > 2 and sum(items[:3]) <= residual:
        return None
    best_pair_size = max(
        item + items[j]
        for i, item in enumerate(items)
        if (j := min(i, bisect_right(items, residual - item)) - 1) >= 0
    )
    if largest >= best_pair_size:
        return (largest,)
    second_idx = min(len(items) - 1, bisect_right(items, residual - largest)) - 1
    if second_idx < 0:
        return None
    next_larger = list(islice((item for item in items if item > items[second_idx]), 2))
    return (
        (largest, items[second_idx])
        if len(next_larger) < 2 or sum(next_larger) > residual
        else None
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items, largest first, into the fullest bin that fits, batching identical bins."""
    patterns_by_residual: dict[int, list[BinPattern]] = defaultdict(list)
    residuals: list[int] = []

    def add_pattern(residual: int, pattern: BinPattern) -> None:
        if not patterns_by_residual[residual]:
            insort(residuals, residual)
        patterns_by_residual[residual].append(pattern)

    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect_left(residuals, size)
            if best_fit_idx < len(residuals):
                residual = residuals[best_fit_idx]
                items, num_bins = patterns_by_residual[residual].pop()
                if not patterns_by_residual[residual]:
                    del residuals[best_fit_idx]
            else:
                residual, items, num_bins = capacity, (), remaining
            # The best-fit bin remains the best fit until it has no capacity left for this size.
            items_per_bin = min(residual // size, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            add_pattern(
                residual - items_per_bin * size,
                BinPattern((*items, (size, items_per_bin)), num_filled),
            )
            if items and num_bins > num_filled:
                add_pattern(residual, BinPattern(items, num_bins - num_filled))
            remaining -= items_per_bin * num_filled
    return [
        pattern for residual in residuals for pattern in patterns_by_residual[residual]
    ]
