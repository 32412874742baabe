"""Proportional allocation of a total by weight, using exact arithmetic."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to the weights, redistributing any excess over a cap.

    The shares sum to less than `total` only if every share with positive weight is at its cap.
    """
    shares = [Fraction(0)] * len(weights)
    eligible_indices = [i for i, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[i] for i in eligible_indices)
    for i in sorted(eligible_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total -= shares[i]
        remaining_weight -= weights[i]
    return shares


def sainte_lague(
    votes: Sequence[Fraction], seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party with the highest quotient votes / (2 * allocated + 1).

    Ties go to the lowest index, and parties at their cap are skipped. Adding seats never reduces a
    party's allocation (house monotonicity), so the difference between the allocations for two
    totals is itself a fair allocation of the additional seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    # Allocate most seats in bulk by rounding with a conservatively high divisor. This assigns only
    # seats that the highest quotients would win anyway.
    bulk_seats = max(0, seats - len(votes))
    allocated = [
        min(cap, int(party_votes * bulk_seats / total_votes + Fraction(1, 2)))
        for party_votes, cap in zip(votes, caps)
    ]
    quotient_heap = [
        (-Fraction(party_votes, 2 * allocated[i] + 1), i)
        for i, party_votes in enumerate(votes)
        if party_votes
    ]
    heapq.heapify(quotient_heap)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and quotient_heap:
        _, i = heapq.heappop(quotient_heap)
        if allocated[i] < caps[i]:
            allocated[i] += 1
            remaining_seats -= 1
            heapq.heappush(
                quotient_heap, (-Fraction(votes[i], 2 * allocated[i] + 1), i)
            )
    return allocated
