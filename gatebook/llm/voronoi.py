"""Voronoi partitioning for the metric similarity join: pivots, regions and boundary windows.

A region contains *home* sets, which are assigned to it, and *outer* sets, which are replicated to
it. It is responsible for home-home and home-outer pairs. Splitting a region assigns each such pair
within the join radius to exactly one subregion.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gatebook.llm.shingles import MATRIX_CELLS, ShingleSets

NUM_PIVOTS = 32
# Distance from every set to a final, virtual pivot that collects sets far from all real pivots.
OUTSKIRTS = 0.5
EPSILON = 1e-9
LEAF_SETS = 8


class VoronoiCell(NamedTuple):
    """The rows of one pivot's region. ``core`` rows are so close to it that they all match pairwise."""

    pivot: int
    rows: np.ndarray
    home: np.ndarray
    core: np.ndarray


def choose_pivots(candidates: ShingleSets, radius: float) -> ShingleSets:
    """Build a pivot for each of the most central candidates that are over ``2 * radius`` apart.

    Each pivot is the majority set of the nearby candidates. For near duplicates, this approximates
    the original text.
    """
    distances = candidates.distances(candidates)
    is_near = distances <= min(2 * radius, 1 - EPSILON)
    selected = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if not is_near[candidate, selected].any():
            selected.append(candidate)
    neighbourhoods = (
        candidates.take(np.flatnonzero(is_near[candidate])) for candidate in selected
    )
    return ShingleSets.of_arrays([sets.majority() for sets in neighbourhoods])


def split(
    distances: np.ndarray, is_home: np.ndarray, radius: float
) -> Iterator[VoronoiCell]:
    """Partition sets by distance to the pivots, preserving every pair within ``radius``.

    A set's home cell is that of its nearest pivot. By the triangle inequality, its matches are at
    most ``2 * radius`` farther from that pivot than from their own, so they are replicated there as
    outer sets. A home set is replicated only to lower-numbered cells, because sets from
    higher-numbered cells are replicated to its own.
    """
    distances = np.vstack([distances, np.full(len(is_home), OUTSKIRTS)])
    nearest = distances.argmin(axis=0)
    min_distances = distances.min(axis=0)
    in_window = (
        distances <= np.minimum(min_distances + radius, OUTSKIRTS) + radius + EPSILON
    )
    in_window[-1] = min_distances + radius + EPSILON >= OUTSKIRTS
    in_core = distances <= radius / 2 - EPSILON
    in_core[-1] = False
    for pivot in range(len(distances)):
        rows = np.flatnonzero(in_window[pivot] & (~is_home | (pivot <= nearest)))
        in_home_cell = is_home[rows] & (nearest[rows] == pivot)
        yield VoronoiCell(
            pivot, rows, in_home_cell, in_home_cell & in_core[pivot, rows]
        )


def _find_leaf_edges(
    sets: ShingleSets, is_home: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    home_rows = np.flatnonzero(is_home)
    batch_size = MATRIX_CELLS // len(is_home) + 1
    for start in range(0, len(home_rows), batch_size):
        batch = home_rows[start : start + batch_size]
        intersection_sizes, union_sizes = sets.overlaps(batch)
        is_match = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        src, dst = np.nonzero(
            is_match & (~is_home | (batch[:, None] < np.arange(len(is_home))))
        )
        yield np.stack([batch[src], dst])


def find_region_edges(
    sets: ShingleSets, is_home: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield each edge the region is responsible for exactly once, in batches of shape ``(2, n)``.

    The region is split recursively while each split at least halves the candidate pairs. The
    remaining pairs are compared exactly.
    """
    radius = float(1 - threshold)
    stack = [(np.arange(len(is_home)), is_home, np.inf)]
    while stack:
        rows, is_home, num_parent_pairs = stack.pop()
        home_rows, region = np.flatnonzero(is_home), sets.take(rows)
        num_pairs = len(home_rows) * len(rows)
        if len(home_rows) > LEAF_SETS and 2 * num_pairs <= num_parent_pairs:
            candidates = region.take(
                home_rows[:: max(len(home_rows) // NUM_PIVOTS + 1, 2)]
            )
            cells = split(
                choose_pivots(candidates, radius).distances(region), is_home, radius
            )
            stack += [(rows[cell.rows], cell.home, num_pairs) for cell in cells]
        elif num_pairs > 1:
            yield from (
                rows[edges] for edges in _find_leaf_edges(region, is_home, threshold)
            )


def merge_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Apply union-find in place. ``roots`` maps each row to the minimum row of its component."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        edge_roots = roots[edges]
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]
