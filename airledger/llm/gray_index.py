"""A hierarchical Hamming distance index over fingerprints in Gray-code order (based on Tang et al., EDBT 2015).

Adjacent fingerprints in Gray-code order share most of their leading bits. Each node covers a contiguous range of
fingerprints and stores their common bits as a ``pattern`` and a ``mask``. Two nodes are compared only on bits not
already compared for their parents. Once the cumulative distance exceeds the limit, all descendant pairs are pruned.

Leading bits prune few candidates while mismatches are still allowed in them, so each fingerprint is indexed under
``max_distance + 1`` rotations. Two close fingerprints have an identical leading segment in at least one rotation,
which lets the search require an exact prefix match. This module implements the task-local part of the index.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 15


class Level(NamedTuple):
    """The nodes at one tree level. The children of node ``n`` start at index ``n * _FAN_OUT`` in the level below."""

    masks: np.ndarray
    patterns: np.ndarray


def segment_bits(max_distance: int) -> int:
    """Return the number of leading bits that must match, which is also the step between rotations."""
    return 64 // (max_distance + 1)


def build_levels(fingerprints: np.ndarray, depth: int) -> list[Level]:
    """Build a tree over unsigned fingerprints in Gray-code order: the leaves, then ``depth`` levels above them."""
    levels = [Level(~np.zeros_like(fingerprints), fingerprints)]
    and_bits = or_bits = fingerprints
    for _ in range(depth):
        starts = np.arange(0, len(and_bits), _FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
        levels.append(Level(~(and_bits ^ or_bits), and_bits))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield pairs within ``max_distance`` that share the leading segment. Self-join ``left`` if ``right`` is None."""
    is_self_join = right is None
    depth, capacity = 1, _FAN_OUT
    while capacity < max(len(left), 0 if is_self_join else len(right)):
        depth, capacity = depth + 1, capacity * _FAN_OUT
    left_tree = build_levels(left, depth)
    right_tree = left_tree if is_self_join else build_levels(right, depth)
    suffix_bits = np.uint64(64 - segment_bits(max_distance))
    child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, -1)

    # Each entry holds a batch of node pairs at one height, masks of the bits compared so far, and partial distances.
    stack = [
        (
            depth,
            np.zeros(1, int),
            np.zeros(1, int),
            np.zeros(1, np.uint64),
            np.zeros(1, np.uint8),
        )
    ]
    while stack:
        height, left_idx, right_idx, compared_masks, distance = stack.pop()
        left_level = left_tree[height - 1]
        right_level = right_tree[height - 1]
        left_idx = (left_idx[:, None] * _FAN_OUT + child_offsets[0]).ravel()
        right_idx = (right_idx[:, None] * _FAN_OUT + child_offsets[1]).ravel()
        is_valid = (left_idx < len(left_level.masks)) & (
            right_idx < len(right_level.masks)
        )
        if is_self_join:
            is_valid &= left_idx < right_idx if height == 1 else left_idx <= right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        parent_idx = np.flatnonzero(is_valid) // _FAN_OUT**2
        shared_masks = left_level.masks[left_idx] & right_level.masks[right_idx]
        diff_bits = (
            (left_level.patterns[left_idx] ^ right_level.patterns[right_idx])
            & shared_masks
            & ~compared_masks[parent_idx]
        )
        distance = distance[parent_idx] + np.bitwise_count(diff_bits)
        matches = np.flatnonzero(
            (distance <= max_distance) & (diff_bits >> suffix_bits == 0)
        )
        if height == 1:
            yield left_level.patterns[left_idx[matches]], right_level.patterns[
                right_idx[matches]
            ]
            continue
        for start in range(0, len(matches), _PAIR_BATCH_SIZE):
            batch = matches[start : start + _PAIR_BATCH_SIZE]
            stack.append(
                (
                    height - 1,
                    left_idx[batch],
                    right_idx[batch],
                    shared_masks[batch],
                    distance[batch],
                )
            )
