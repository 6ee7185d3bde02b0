"""Brute-force reference implementations of the iterative jobs."""

from collections.abc import Iterable
from fractions import Fraction
from statistics import mean, pvariance


def reference_sigma_clip(values: list) -> tuple[int, int, float, int]:
    """Remove outliers beyond three standard deviations until convergence.

    Return the input count, the inlier count, the inlier mean and the number of iterations that removed values.
    """
    inliers, iterations = [Fraction(str(value)) for value in values], 0
    while True:
        inlier_mean, max_squared_deviation = mean(inliers), 9 * pvariance(inliers)
        remaining = [
            value
            for value in inliers
            if (value - inlier_mean) ** 2 <= max_squared_deviation
        ]
        if len(remaining) == len(inliers):
            return len(values), len(inliers), float(inlier_mean), iterations
        inliers, iterations = remaining, iterations + 1


def merge_overlapping_sets(sets: Iterable[Iterable[int]]) -> list[set[int]]:
    """Merge overlapping sets into disjoint connected components."""
    components: list[set[int]] = []
    for members in map(set, sets):
        overlapping = [
            component for component in components if not component.isdisjoint(members)
        ]
        components = [
            component for component in components if component.isdisjoint(members)
        ] + [members.union(*overlapping)]
    return components
