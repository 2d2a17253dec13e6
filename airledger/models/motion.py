"""Valid ranges of altitude, speed and vertical rate for model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ALTITUDE = 60_000
MAX_SPEED = 1_000
MAX_VERTICAL_RATE = 10_000


def is_plausible_motion() -> Column:
    """Return true if all three columns are in range, false if any is out of range, and null otherwise."""
    return (
        F.col("altitude").between(0, MAX_ALTITUDE)
        & F.col("speed").between(0, MAX_SPEED)
        & F.col("vertical_rate").between(-MAX_VERTICAL_RATE, MAX_VERTICAL_RATE)
    )
