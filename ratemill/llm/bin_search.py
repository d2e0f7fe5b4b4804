"""Bin packing for one pool of lengths: best-fit decreasing, refined by local search.

Items of equal length are interchangeable, so a bin is just a list of lengths.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(position)
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items until no bin can be filled further from an emptier one, then drop empty bins.

    Each exchange increases the load of the fuller bin. This raises the sum of squared loads, which
    guarantees termination and consolidates free space into fewer bins.
    """
    bins = [list(items) for items in bins]
    while _run_exchange_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(open_bins: list[Bin], capacity: int) -> bool:
    """Exchange items between each bin and later bins, fullest first. Return whether any moved."""
    open_bins.sort(key=sum, reverse=True)
    exchange_index, improved = _ExchangeIndex(), False
    for bin_id, items in enumerate(open_bins):
        exchange_index.enter(bin_id, items)
    for bin_id, items in enumerate(open_bins):
        exchange_index.leave(bin_id)
        while items and (
            exchange := exchange_index.best_deal(items, capacity - sum(items))
        ):
            outgoing, other_id, incoming = exchange
            _move_items(outgoing, items, open_bins[other_id])
            _move_items(incoming, open_bins[other_id], items)
            exchange_index.leave(other_id)
            exchange_index.enter(other_id, open_bins[other_id])
            improved = True
    return improved


class _ExchangeIndex:
    """Index of the one- and two-item bundles available for exchange, keyed by total length."""

    def __init__(self) -> None:
        self._bundles: dict[int, dict[int, Bundle]] = {}
        self._sellers: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._on_offer = 0

    def enter(self, bin_id: int, items: Bin) -> None:
        self._bundles[bin_id] = _bundles(items)
        for total in self._bundles[bin_id]:
            self._sellers[total][bin_id] = None
            self._on_offer |= 1 << total

    def leave(self, bin_id: int) -> None:
        for total in self._bundles.pop(bin_id):
            del self._sellers[total][bin_id]
            if not self._sellers[total]:
                self._on_offer ^= 1 << total

    def best_deal(
        self, items: Bin, free_space: int
    ) -> tuple[Bundle, int, Bundle] | None:
        """Find the exchange that fills the most free space.

        Returns (outgoing bundle, other bin ID, incoming bundle), or None if no exchange helps.
        """
        best_gain, best_exchange = 0, None
        for total, outgoing in {0: (), **_bundles(items)}.items():
            # Bit n of `_on_offer` is set if some bin has a bundle of exactly n tokens.
            gain = (
                self._on_offer >> (total + 1) & ((1 << free_space) - 1)
            ).bit_length()
            if gain > best_gain:
                other_id = next(reversed(self._sellers[total + gain]))
                best_gain = gain
                best_exchange = (
                    outgoing,
                    other_id,
                    self._bundles[other_id][total + gain],
                )
        return best_exchange


def _bundles(items: Bin) -> dict[int, Bundle]:
    """Map each total length reachable with one or two items to a bundle with that total."""
    counts = Counter(items)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    singles = [(length,) for length in counts]
    return {
        sum(bundle): bundle
        for bundle in (*singles, *equal_pairs, *combinations(counts, 2))
    }


def _move_items(lengths: Bundle, source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)
