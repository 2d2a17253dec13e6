"""Douglas-Peucker thinning of many short paths at once, for use inside tasks.

This module travels to the executors by value, so they need nothing installed beyond NumPy and pandas.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def douglas_peucker_mask(
    micros: np.ndarray, position: np.ndarray, starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Which points stay, of paths laid end to end; ``starts`` marks the first point of each.

    Every pass splits all unfinished stretches at their worst point, the earliest on a tie.
    """
    kept = starts | np.roll(starts, -1)
    undecided = np.flatnonzero(~kept)
    while undecided.size:
        anchors = np.flatnonzero(kept)
        after = np.searchsorted(anchors, undecided)
        left, right = anchors[after - 1], anchors[after]
        progress = (
            (micros[undecided] - micros[left]) / (micros[right] - micros[left])
        )[:, None]
        offset = position[undecided] - (
            position[left] + (position[right] - position[left]) * progress
        )
        error = np.sqrt((offset * offset).sum(axis=1))
        _, first, stretch = np.unique(left, return_index=True, return_inverse=True)
        worst = np.maximum.reduceat(error, first)[stretch]
        splits = worst > tolerance
        candidates = np.flatnonzero(splits & (error == worst))
        earliest = candidates[np.unique(stretch[candidates], return_index=True)[1]]
        kept[undecided[earliest]] = True
        undecided = undecided[splits & ~kept[undecided]]
    return kept


def thin_sorted_paths(
    keys: list[str], tolerance: float, frames: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Keep the points that matter of paths sorted by ``keys`` and ``micros``, and add ``dropped_before``.

    The last path of a batch may go on in the next one, so it waits; no more than that is held.
    """

    def path_starts(points: pd.DataFrame) -> np.ndarray:
        columns = [points[key].to_numpy() for key in keys]
        return np.r_[
            True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
        ]

    def thin(points: pd.DataFrame) -> pd.DataFrame:
        position = points[["lat", "lon"]].to_numpy()
        kept = np.flatnonzero(
            douglas_peucker_mask(
                points["micros"].to_numpy(), position, path_starts(points), tolerance
            )
        )
        return points.iloc[kept].assign(dropped_before=np.diff(kept, prepend=-1) - 1)

    waiting = None
    for frame in frames:
        points = pd.concat([waiting, frame], ignore_index=True)
        last_start = np.flatnonzero(path_starts(points))[-1]
        waiting = points.iloc[last_start:]
        if last_start:
            yield thin(points.iloc[:last_start])
    if waiting is not None:
        yield thin(waiting)
