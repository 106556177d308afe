"""Weighted apportionment with per-party caps, using exact arithmetic."""

import heapq
from collections.abc import Sequence
from fractions import Fraction
from math import floor


def compute_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to weight, redistributing any excess over a cap.

    Zero-weight parties receive nothing. Any remainder after all caps are reached is unallocated.
    """
    shares = [Fraction(0)] * len(weights)
    parties = [party for party, weight in enumerate(weights) if weight]
    remaining_weight = sum(weights)
    for party in sorted(parties, key=lambda party: caps[party] / weights[party]):
        shares[party] = min(
            Fraction(caps[party]), total * weights[party] / remaining_weight
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def sainte_lague(
    seats: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate seats using the Sainte-Laguë method with per-party caps.

    Each seat goes to the party with the highest quotient `weight / (2 * allocated seats + 1)` among
    those below their cap. Ties go to the lower index. The rounded shares of a slightly smaller seat
    total are an intermediate state of this procedure, so allocation starts from them and the loop
    assigns at most as many seats as there are parties.
    """
    initial_seats = max(Fraction(0), seats - Fraction(len(weights), 2))
    allocated = [
        floor(share + Fraction(1, 2))
        for share in compute_capped_shares(initial_seats, weights, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -weights[party] / (2 * allocated[party] + 1), party

    heap = [make_heap_entry(party) for party, weight in enumerate(weights) if weight]
    heapq.heapify(heap)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        if allocated[party] < caps[party]:
            allocated[party] += 1
            remaining_seats -= 1
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
