"""Range join of timestamped rows to the time windows that contain them.

The recorded tables are related only by time. A pure range join would make Spark compare every row
with every window. Instead, time is split into bins, each window is exploded into the bins it
overlaps, and rows are matched to windows by an equi-join on the bin index.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import HOUR, SECOND
from airledger.operators.joins import broadcast_if_small
from airledger.operators.observations import filter_window

_CELLS_PER_WINDOW = 16
_SPARE_CELLS = 20_000


@dataclass(frozen=True)
class _TimeGrid:
    """Fixed-width bins (cells) from ``low`` to ``high`` in epoch microseconds; the first and last are unbounded."""

    low: int
    high: int
    width: int
    max_listings: int
    first_start: int
    last_end: int | None

    def cell(self, epoch_micros: Column) -> Column:
        """Return the bin index of a timestamp. Null represents an open end and maps to the last bin."""
        clamped = F.greatest(F.least(epoch_micros, F.lit(self.high)), F.lit(self.low))
        return F.call_function("div", clamped - self.low, F.lit(self.width))


class TimeWindows:
    """Half-open time windows ``[window_start, window_end)``, uniquely identified by ``keys``.

    A null end means open-ended. Windows may overlap; those with a null start or non-positive duration match no rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = rows
        self.keys = list(keys)

    @cached_property
    def with_length(self) -> DataFrame:
        """The windows that have a start and either an open end or a positive duration."""
        start = F.col("window_start")
        end = F.col("window_end")
        return self.rows.filter(start.isNotNull() & (end.isNull() | (end > start)))

    @property
    def span(self) -> tuple[int, int | None]:
        """The earliest start and latest end in epoch microseconds; the end is ``None`` if any window is open."""
        return self._grid.first_start, self._grid.last_end

    @property
    def max_filled(self) -> int:
        """An upper bound on the number of windows that can match rows."""
        return self._grid.max_listings

    def narrow(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Filter rows to the windows' overall time range, using a predicate that is pushed down to the scan."""
        return filter_window(rows, time_col, *self.span)

    def assign(self, rows: DataFrame, time_col: str, how: str = "inner") -> DataFrame:
        """Join each row to every window that contains its ``time_col``. ``rows`` may be a streaming DataFrame.

        ``how`` is a Spark join type: ``left`` keeps unmatched rows, and ``left_anti`` returns only unmatched rows.
        """
        grid = self._grid
        start = F.col("window_start")
        end = F.col("window_end")
        event_time = F.col(time_col)
        bins = F.sequence(
            grid.cell(F.unix_micros(start)), grid.cell(F.unix_micros(end) - 1)
        )
        window_bins_df = broadcast_if_small(
            self.with_length.withColumn("window_cell", F.explode(bins)),
            grid.max_listings,
        )
        join_condition = (
            (grid.cell(F.unix_micros(event_time)) == F.col("window_cell"))
            & (event_time >= start)
            & (end.isNull() | (event_time < end))
        )
        if how in ("inner", "left_semi"):
            rows = self.narrow(rows, time_col)
        return rows.join(window_bins_df, join_condition, how).drop("window_cell")

    def count(self, rows: DataFrame, time_col: str, count_col: str) -> DataFrame:
        """Count ``rows`` per window as ``count_col``, omitting windows with no rows."""
        return (
            self.assign(rows, time_col)
            .groupBy(*self.keys)
            .agg(F.count("*").alias(count_col))
        )

    def with_counts(self, *count_dfs: DataFrame) -> DataFrame:
        """Left-join each of ``count_dfs`` to the windows, filling missing counts with 0."""
        windows_df = self.rows
        for count_df in count_dfs:
            count_cols = [name for name in count_df.columns if name not in self.keys]
            windows_df = windows_df.join(count_df, self.keys, "left").fillna(
                0, count_cols
            )
        return windows_df

    @cached_property
    def _grid(self) -> _TimeGrid:
        """Compute the bin bounds and width from a single row of window statistics.

        No window closes before the earliest end or opens after the latest start, so one bin covers
        each side, however long the windows are. In between, the bin width is half the median window
        duration, increased if needed to keep the exploded row count proportional to the window count.
        """
        stats = (
            self.with_length.selectExpr(
                "unix_micros(window_start) AS opens",
                "unix_micros(window_end) AS closes",
            )
            .selectExpr(
                "count(*) AS windows",
                "count(closes) AS closed",
                "min(opens) AS first_start",
                "max(opens) AS last_start",
                "least(min(closes), max(opens)) AS low",
                "max(closes) AS last_end",
                "coalesce(sum(double(closes - opens)), 0) AS closed_length",
                "percentile_approx(closes - opens, 0.5, 100) AS typical_length",
            )
            .first()
        )
        if not stats.windows:
            return _TimeGrid(
                low=0, high=0, width=SECOND, max_listings=0, first_start=0, last_end=0
            )
        span = stats.last_start - stats.low
        open_window_count = stats.windows - stats.closed
        total_duration = (
            min(stats.closed_length, stats.closed * span) + open_window_count * span
        )
        row_budget = _SPARE_CELLS + _CELLS_PER_WINDOW * stats.windows
        bin_width = max(
            SECOND,
            (stats.typical_length or HOUR) // 2,
            math.ceil(total_duration / row_budget),
        )
        return _TimeGrid(
            low=stats.low,
            high=stats.last_start,
            width=bin_width,
            max_listings=math.ceil(total_duration / bin_width) + 2 * stats.windows,
            first_start=stats.first_start,
            last_end=None if open_window_count else stats.last_end,
        )
