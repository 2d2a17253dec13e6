"""Forecast hourly message volume as a baseline for detecting drops in traffic."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import DAY, HOUR, timestamp_literal, micros_between
from airledger.operators.calendar import find_gaps_by_period, build_hour_windows
from airledger.operators.payloads import count_messages_per_window
from airledger.workspace import materialize


def forecast_messages(
    messages: DataFrame,
    sessions: DataFrame,
    train_from: datetime,
    forecast_from: datetime,
    forecast_until: datetime,
) -> DataFrame:
    """Return actual and expected message counts per forecast hour, training on the preceding hours.

    Traffic has daily seasonality, and few messages are logged outside recording sessions. The model
    therefore combines a seasonal curve for recorded time with a constant rate for gaps, weighted by
    the fraction of the hour covered by sessions.
    """
    hourly_df = materialize(
        _build_hourly_features(messages, sessions, train_from, forecast_until)
    )
    is_training = F.col("hour_start") < timestamp_literal(forecast_from)
    mean, stddev = (
        hourly_df.filter(is_training)
        .agg(F.avg("messages"), F.stddev_pop("messages"))
        .first()
    )
    if stddev:
        # Scale the label by its mean so that regularization strength is independent of volume.
        training_df = hourly_df.filter(is_training).withColumn(
            "label", F.col("messages") / mean
        )
        ridge = LinearRegression(
            regParam=0.001, fitIntercept=False, standardization=False, solver="normal"
        )
        hourly_df = ridge.fit(training_df).transform(hourly_df)
    else:
        hourly_df = hourly_df.withColumn("prediction", F.lit(1.0))
    expected = F.greatest("prediction", F.lit(0.0)) * (mean or 0.0)
    return hourly_df.filter(~is_training).select(
        "hour_start", "messages", expected.alias("expected_messages")
    )


def _build_hourly_features(
    messages: DataFrame, sessions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return hourly ``messages`` counts, with ``features`` derived only from time of day and session coverage."""
    hours = build_hour_windows(messages.sparkSession, start, end)
    periods = hours.rows.withColumnsRenamed(
        {"window_start": "day_start", "window_end": "day_end"}
    )
    gaps_by_hour = find_gaps_by_period(sessions, periods).groupBy("hour_start")
    gap_durations = gaps_by_hour.agg(
        F.sum(micros_between("window_start", "window_end")).alias("gap_micros")
    )

    angle = F.pmod(F.unix_micros("hour_start"), F.lit(DAY)) * (2 * math.pi / DAY)
    fourier_terms = [
        F.lit(1.0),
        F.sin(angle),
        F.cos(angle),
        F.sin(angle * 2),
        F.cos(angle * 2),
    ]
    gap_fraction = F.col("gap_micros") / HOUR
    features = array_to_vector(
        F.array(gap_fraction, *[term * (1 - gap_fraction) for term in fourier_terms])
    )
    hourly_counts = hours.with_counts(
        count_messages_per_window(messages, hours), gap_durations
    )
    return hourly_counts.select("hour_start", "messages", features.alias("features"))
