"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of equal size are assigned in bulk: the best-fit bin remains the best fit until no more of
them fit. Runtime therefore depends on the number of distinct sizes and bins, not on the item count.
"""

from collections.abc import Mapping
from typing import NamedTuple


class ShardAssignment(NamedTuple):
    """Assigns items of the given ``size`` with indices in [``first``, ``stop``) to ``shard``."""

    size: int
    first: int
    stop: int
    shard: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[ShardAssignment]:
    """Pack ``counts[size]`` items of each size. An item larger than ``capacity`` gets its own bin."""
    assignments, bins, num_bins = [], BinTree(), 0
    for size, count in sorted(counts.items(), reverse=True):
        num_assigned = 0
        while num_assigned < count:
            free_space, shard = bins.pop_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            num_bins = max(num_bins, shard + 1)
            num_items = min(count - num_assigned, free_space // size)
            assignments.append(
                ShardAssignment(size, num_assigned, num_assigned + num_items, shard)
            )
            bins.add(free_space - num_items * size, shard)
            num_assigned += num_items
    return assignments


def find_min_capacity(counts: Mapping[int, int], num_shards: int) -> int:
    """Approximate the minimum capacity that fits all items in ``num_shards`` bins, balancing them."""

    def is_feasible(capacity: int) -> bool:
        return all(
            assignment.shard < num_shards
            for assignment in best_fit_decreasing(counts, capacity)
        )

    # Items larger than the average load get their own bins; the remaining average is a lower bound.
    total = sum(size * count for size, count in counts.items())
    remaining_shards = num_shards
    for size, count in sorted(counts.items(), reverse=True):
        if size * remaining_shards <= total:
            break
        total = total - size * count
        remaining_shards = remaining_shards - count
    high = max(1, -(-total // remaining_shards))
    low, tolerance = high - 1, max(1, high >> 16)

    step = tolerance
    while not is_feasible(high):
        low, high, step = high, high + step, 2 * step
    while high - low > tolerance:
        middle = (low + high) // 2
        low, high = (low, middle) if is_feasible(middle) else (middle, high)
    return high


class _Node(NamedTuple):
    left: "_Node | None"
    bin: tuple[int, int]
    right: "_Node | None"
    height: int


class BinTree:
    """An AVL tree of (free space, shard) pairs."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, free_space: int, shard: int) -> None:
        self._root = _insert(self._root, (free_space, shard))

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the bin with the least free space that fits ``size``, breaking ties by lowest shard."""
        self._root, best_fit = _pop_at_least(self._root, size)
        return best_fit


def _insert(node: _Node | None, bin_: tuple[int, int]) -> _Node:
    if node is None:
        return _join(None, bin_, None)
    if bin_ < node.bin:
        return _balance(_insert(node.left, bin_), node.bin, node.right)
    return _balance(node.left, node.bin, _insert(node.right, bin_))


def _pop_at_least(
    node: _Node | None, min_space: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    if node is None:
        return None, None
    if node.bin[0] < min_space:
        right, best_fit = _pop_at_least(node.right, min_space)
        return _balance(node.left, node.bin, right), best_fit
    left, best_fit = _pop_at_least(node.left, min_space)
    if best_fit:
        return _balance(left, node.bin, node.right), best_fit
    right, successor = _pop_at_least(node.right, min_space)
    return (_balance(left, successor, right) if successor else left), node.bin


def _balance(left: _Node | None, bin_: tuple[int, int], right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they are unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _join(outer, pivot, _join(inner, bin_, right))
        return _join(
            _join(outer, pivot, inner.left), inner.bin, _join(inner.right, bin_, right)
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _join(_join(left, bin_, inner), pivot, outer)
        return _join(
            _join(left, bin_, inner.left), inner.bin, _join(inner.right, pivot, outer)
        )
    return _join(left, bin_, right)


def _join(left: _Node | None, bin_: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, bin_, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
