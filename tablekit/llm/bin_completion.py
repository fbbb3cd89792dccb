"""Few bins for pieces of whole-number lengths, found on how often each length occurs.

Pieces of one length are interchangeable, so a packing is a table of fillings (the lengths
in one bin, longest first) and of how many bins are filled that way.  The work depends on
the bin size alone, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

Filling = tuple[int, ...]


def least_bins(counts: Sequence[int], size: int) -> int:
    """A number of bins that no packing can go below.  ``counts[n]`` is how many pieces have length ``n``.

    For every ``k`` the pieces over half a bin need a bin each, and those from ``k`` to half a
    bin only fit into what these leave free, or into further bins.
    """
    pieces = [*accumulate(reversed(counts))][::-1] + [0]
    total = [*accumulate(n * counts[n] for n in range(size, -1, -1))][::-1] + [0]
    half, best = size // 2 + 1, 0
    for k in range(size // 2 + 1):
        free = (pieces[half] - pieces[size - k + 1]) * size - (total[half] - total[size - k + 1])
        best = max(best, pieces[half] + max(0, -((free - total[k] + total[half]) // size)))
    return best


def best_fit(counts: Sequence[int], size: int) -> Counter[Filling]:
    """Place the longest pieces first, each into the bin with the least space that takes it."""
    by_space: list[Counter[Filling]] = [Counter() for _ in range(size + 1)]
    for length in range(size, 0, -1):
        left, space = counts[length], length
        while left:
            while space < size and not by_space[space]:
                space += 1
            if space == size:
                each = size // length
                for copies, bins in ((each, left // each), (left % each, 1)):
                    if copies and bins:
                        by_space[size - copies * length][(length,) * copies] += bins
                break
            filling, bins = by_space[space].popitem()
            used = min(bins, left)
            if bins > used:
                by_space[space][filling] = bins - used
            by_space[space - length][(*filling, length)] += used
            left -= used
            space = length
    return sum(by_space, Counter())


def _dominated(filling: Filling, by: Filling) -> bool:
    """Whether the pieces of ``filling`` fit inside those of ``by``, which then uses the space better."""
    room = list(by)
    for piece in filling:
        place = next((i for i, r in enumerate(room) if r >= piece), None)
        if place is None:
            return False
        room[place] -= piece
    return True


def fillings(left: Sequence[int], space: int, max_waste: int, choices: int = 8) -> Iterator[Filling]:
    """Undominated sets of the pieces ``left`` for a space: least waste first, then longest pieces first.

    At most ``choices`` sets of each waste are looked at.
    """
    full = (2 << space) - 1
    lengths, sums = [], [1]  # sums[i] has a bit for every total that the first i lengths can make
    for length in range(1, space + 1):
        if left[length]:
            reach, step, copies = sums[-1], 1, min(left[length], space // length)
            while copies:
                step = min(step, copies)
                reach |= reach << step * length & full
                copies, step = copies - step, 2 * step
            lengths.append(length)
            sums.append(reach)

    def exactly(total: int, kinds: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        for i in range(kinds - 1, -1, -1):
            if not sums[i + 1] >> total & 1:
                return
            for copies in range(min(left[lengths[i]], total // lengths[i]), 0, -1):
                rest = total - copies * lengths[i]
                if sums[i] >> rest & 1:
                    yield from ((lengths[i],) * copies + more for more in exactly(rest, i))

    seen: list[Filling] = []
    for waste in range(min(max_waste, space) + 1):
        for filling in islice(exactly(space - waste, len(lengths)), choices):
            if not any(_dominated(filling, other) for other in seen):
                seen.append(filling)
                yield filling


def complete_bins(counts: Sequence[int], size: int, max_steps: int = 2_000) -> Counter[Filling]:
    """Pack all pieces, lengths 1 to ``size``, into as few bins as the search finds.

    The best-fit packing is the first solution.  The search fills the bin of the longest piece
    left with one undominated set after another, as many bins at once as the pieces last, and
    turns back where the space wasted so far rules out a better packing.  It ends at the least
    possible number of bins, when nothing is left to try, or after ``max_steps`` fillings; the
    best packing found is complete in each case.
    """
    best, bound = best_fit(counts, size), least_bins(counts, size)
    left, spare = list(counts), (best.total() - 1) * size - sum(n * c for n, c in enumerate(counts))
    placed: list[tuple[Filling, int]] = []

    def sets_for_longest() -> Iterator[Filling]:
        first = max(n for n, c in enumerate(left) if c)
        others = left.copy()
        others[first] -= 1
        return ((first, *rest) for rest in fillings(others, size - first, size))

    def place(filling: Filling, bins: int) -> None:
        nonlocal spare
        spare -= bins * (size - sum(filling))
        for length in filling:
            left[length] -= bins

    open_sets = [sets_for_longest()] if best.total() > bound else []
    while open_sets and best.total() > bound and max_steps:
        max_steps -= 1
        filling = next(open_sets[-1], None)
        bins = 0
        if filling:
            waste = size - sum(filling)
            bins = min(left[length] // n for length, n in Counter(filling).items())
            bins = min(bins, spare // waste) if waste else bins
        if bins < 1:  # the sets left to try waste no less
            open_sets.pop()
            if placed:
                filling, bins = placed.pop()
                place(filling, -bins)
            continue
        place(filling, bins)
        placed.append((filling, bins))
        if any(left):
            open_sets.append(sets_for_longest())
            continue
        found: Counter[Filling] = Counter()
        for filling, bins in placed:
            found[filling] += bins
        spare -= (best.total() - found.total()) * size
        best = found
        filling, bins = placed.pop()
        place(filling, -bins)
    return best
