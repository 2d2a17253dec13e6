"""A table of each aircraft's latest state, updated incrementally from daily batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.times import utc_day
from airledger.operators.observations import get_latest_rows, filter_sightings
from airledger.sinks.tables import VersionedTable, upsert_by
from airledger.workspace import materialize, short_lived_checkpoints

# The timestamp and ID come first so that struct comparison orders states by recency.
_STATE_COLUMNS = ("captured_at", "snapshot_id", "callsign", "altitude", "lat", "lon")
_ROW_SCHEMA = "hex string, snapshot_id long, captured_at timestamp, callsign string, altitude int, lat double, lon double"


class AircraftStates:
    """One row per aircraft: its latest snapshot, the number of batches that updated it, and its snapshot count.

    A batch is all snapshots stored so far on one UTC day. Each batch's candidate state per aircraft is stored
    alongside the states, so a partial day can be merged and then merged again when more rows arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        state_schema = f"{_ROW_SCHEMA}, writes long, snapshots long"
        candidate_schema = f"{_ROW_SCHEMA}, snapshots long, arrival_day date"
        self._table = VersionedTable(
            spark, f"{folder}/states", state_schema, merge=upsert_by("hex")
        )
        self._offers = VersionedTable(
            spark,
            f"{folder}/offers",
            candidate_schema,
            merge=upsert_by("hex", "arrival_day"),
        )

    def read(self) -> DataFrame:
        """Return the states as of the last merged batch."""
        return self._table.read()

    def merge_batches(self, snapshots: DataFrame) -> None:
        """Upsert the batches in ``snapshots`` that are new or have more rows, oldest first, one commit per batch.

        The changes for all batches are computed in a single pass. Each commit writes only the changed rows,
        so aircraft that are absent from a batch are not rewritten.
        """
        sightings = filter_sightings(snapshots).select(
            "hex", *_STATE_COLUMNS, utc_day("stored_at").alias("arrival_day")
        )
        merged_sizes = self._merged_sizes()
        batch_sizes = sorted(sightings.groupBy("arrival_day").count().collect())
        pending_sizes = {
            day: size for day, size in batch_sizes if size > merged_sizes.get(day, 0)
        }
        if not pending_sizes:
            return
        is_pending = F.col("arrival_day").isin(*pending_sizes)
        self._offers.append(
            get_latest_rows(
                sightings.filter(is_pending),
                ["hex", "arrival_day"],
                snapshots=F.count("*"),
            )
        )
        candidates = self._offers.read().join(
            self._offers.read_last_batch(), "hex", "left_semi"
        )
        with short_lived_checkpoints():
            changes = materialize(
                _compute_states_per_batch(
                    candidates, max(merged_sizes, default=min(pending_sizes))
                ).filter(is_pending)
            )
            for day, size in pending_sizes.items():
                self._table.append(
                    changes.filter(F.col("arrival_day") == day), f"{day}_{size}"
                )

    def _merged_sizes(self) -> dict[date, int]:
        """Return the highest snapshot count merged for each day, parsed from the ``<day>_<size>`` batch names."""
        name_parts = (batch.split("_") for batch in self._table.batches())
        return dict(
            sorted((date.fromisoformat(day), int(size)) for day, size in name_parts)
        )


def _compute_states_per_batch(candidates: DataFrame, merged_until: date) -> DataFrame:
    """Compute each aircraft's state after each batch containing it. Days up to ``merged_until`` are always included."""
    candidate_state = F.struct(*_STATE_COLUMNS)
    is_latest = candidate_state == F.max(candidate_state).over(
        Window.partitionBy("hex").orderBy("arrival_day")
    )
    cumulative_window = Window.partitionBy("hex").orderBy(
        F.greatest("arrival_day", F.lit(merged_until))
    )
    aggregates = {
        "state": F.max(candidate_state),
        "writes": F.count_if("wins"),
        "snapshots": F.sum("snapshots"),
    }
    states = candidates.withColumn("wins", is_latest).withColumns(
        {name: agg.over(cumulative_window) for name, agg in aggregates.items()}
    )
    return states.select("arrival_day", "hex", "state.*", "writes", "snapshots")
