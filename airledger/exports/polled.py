"""Poll-triggered payloads: final payloads for ended sessions, and rolling-window payloads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import SECOND
from airledger.operators.observations import get_latest_per_aircraft
from airledger.operators.payloads import (
    Payloads,
    attach_message_counts,
    get_latest_states,
    get_visible_snapshots,
)
from airledger.operators.windows import TimeWindows
from airledger.sources.tables import RecordingSource
from airledger.workspace import materialize


class DueDocuments:
    """The documents due for a batch of polls, built from a single scan of the snapshots.

    A ``final`` document covers its session from the start up to the poll and counts the messages in that
    window. A ``rolling`` document starts ``max_age_seconds`` before the poll, has no upper bound, and counts
    the entire message log. Both include only snapshots stored as of the poll time.

    Args:
        due_documents: Rows with ``kind``, ``tick_id``, ``polled_at``, ``started_at`` and any extra header columns.
    """

    def __init__(self, due_documents: DataFrame, max_age_seconds: int):
        is_final = F.col("kind") == "final"
        polled_at = F.col("polled_at")
        rolling_start = F.timestamp_micros(
            F.unix_micros(polled_at) - max_age_seconds * SECOND
        )
        bounds = {
            "window_start": F.when(is_final, F.col("started_at")).otherwise(
                rolling_start
            ),
            "window_end": F.when(is_final, polled_at),
            "as_of": polled_at,
            "stored_by": polled_at,
        }
        window_spec = Window.partitionBy("kind", "window_start").orderBy(
            "polled_at", "tick_id"
        )
        windows = materialize(
            due_documents.withColumns(bounds).withColumn(
                "earlier_end", F.lag("window_end").over(window_spec)
            )
        )
        self._windows = TimeWindows(windows, ["tick_id", "kind"])
        agg_exprs = (
            F.count_if(~is_final),
            F.count("earlier_end"),
            F.unix_micros(F.max(polled_at)),
        )
        self._rolling, self._repeats, self.last_poll_micros = (
            windows.coalesce(1).agg(*agg_exprs).first()
        )

    def payloads(
        self, source: RecordingSource, get_message_total: Callable[[], int]
    ) -> Payloads:
        """Build the payload for each due document."""
        windows = self._windows
        snapshots = source.observations(*windows.span)
        states = get_latest_states(
            self._contenders(snapshots) if self._repeats else snapshots, windows
        )
        message_counts = attach_message_counts(
            windows, source.message_times(*windows.span)
        )
        total = F.lit(get_message_total() if self._rolling else 0)
        headers = message_counts.withColumn(
            "messages",
            F.when(F.col("kind") == "final", F.col("messages")).otherwise(total),
        )
        return Payloads(headers, states, windows.keys, are_raw=True)

    def _contenders(self, snapshots: DataFrame) -> DataFrame:
        """Return the candidates for each aircraft's latest snapshot in any window.

        A session that is finalized repeatedly has nested windows, each containing the previous one.
        Each snapshot is ranked only in the first window where it is visible, so it is sorted just once.
        """
        in_previous_window = (F.col("captured_at") < F.col("earlier_end")) & (
            F.col("stored_at") <= F.col("earlier_end")
        )
        new_snapshots = get_visible_snapshots(snapshots, self._windows).filter(
            F.col("earlier_end").isNull() | ~in_previous_window
        )
        return get_latest_per_aircraft(new_snapshots, self._windows.keys).select(
            *snapshots.columns
        )
