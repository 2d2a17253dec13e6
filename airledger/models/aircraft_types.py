"""Classify aircraft types from altitude, speed and vertical rate."""

import math
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import null_if_empty
from airledger.functions.times import utc_day
from airledger.models.motion import is_plausible_motion
from airledger.operators.observations import filter_sightings
from airledger.workspace import list_child_names, materialize

_EXAMPLES_PER_TASK = 200_000


def build_daily_examples(snapshots: DataFrame) -> DataFrame:
    """Return one row per aircraft and UTC day, with ``features`` and the most frequent type as ``label``.

    The features are the min, max and mean of altitude, speed and absolute vertical rate. Values are
    summed as integers so that floating-point rounding cannot depend on how rows are grouped by label.
    """
    metrics = {
        "altitude": F.col("altitude"),
        "speed": F.floor(F.col("speed") * 10),
        "rate": F.abs("vertical_rate"),
    }
    partial_aggs = [F.count("*").alias("rows")]
    features = []
    for name, value in metrics.items():
        min_col, max_col, sum_col = (
            f"{stat}_{name}" for stat in ("least", "greatest", "total")
        )
        partial_aggs += [
            F.min(value).alias(min_col),
            F.max(value).alias(max_col),
            F.sum(value).alias(sum_col),
        ]
        features += [F.min(min_col), F.max(max_col), F.sum(sum_col) / F.sum("rows")]
    label_sort_key = F.when(
        F.col("label").isNotNull(), F.struct(-F.col("rows"), "label")
    )
    return (
        filter_sightings(snapshots.filter(is_plausible_motion()))
        .groupBy(
            "hex",
            utc_day("captured_at").alias("utc_day"),
            null_if_empty("type_code").alias("label"),
        )
        .agg(*partial_aggs)
        .groupBy("hex", "utc_day")
        .agg(
            F.min_by("label", label_sort_key).alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
    )


def train_aircraft_type_model(training_df: DataFrame, folder: str) -> None:
    """Fit a random forest and save it with its label indexer as the next model version in ``folder``.

    Bootstrap sampling depends on row order, so the examples are repartitioned and sorted for reproducibility.
    """
    num_partitions = math.ceil(training_df.count() / _EXAMPLES_PER_TASK)
    sorted_df = training_df.repartition(
        num_partitions, "hex", "utc_day"
    ).sortWithinPartitions("hex", "utc_day")
    label_indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(
        training_df
    )
    classifier = RandomForestClassifier(
        labelCol="label_no", numTrees=20, maxDepth=8, maxBins=64, seed=1
    )
    model_path = f"{folder}/model={max(_list_model_versions(training_df.sparkSession, folder), default=0) + 1}"
    classifier.fit(label_indexer.transform(sorted_df)).save(f"{model_path}/forest")
    label_indexer.save(f"{model_path}/labels")


def _list_model_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name.removeprefix("model="))
        for name in list_child_names(spark, folder)
        if name.startswith("model=")
    )


def _latest_model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete model. Labels are saved last, so they mark a completed write."""
    for version in reversed(_list_model_versions(spark, folder)):
        if any(
            name.startswith("part-")
            for name in list_child_names(spark, f"{folder}/model={version}/labels/data")
        ):
            return f"{folder}/model={version}"
    raise FileNotFoundError(f"No model has been saved in {folder}")


def predict_types(examples: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_type`` using the latest model in ``folder``. Existing labels are ignored."""
    model_path = _latest_model_path(examples.sparkSession, folder)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_type",
        labels=StringIndexerModel.load(f"{model_path}/labels").labels,
    )
    predictions = RandomForestClassificationModel.load(
        f"{model_path}/forest"
    ).transform(examples)
    return label_decoder.transform(predictions).select(
        *examples.columns, "predicted_type"
    )


def train_and_predict_types(
    snapshots: DataFrame, from_day: date, folder: str
) -> DataFrame:
    """Train on the days before ``from_day`` and predict a type for every example on or after it."""
    examples = materialize(build_daily_examples(snapshots))
    training_df = examples.filter(
        (F.col("utc_day") < from_day) & F.col("label").isNotNull()
    )
    inference_df = examples.filter(F.col("utc_day") >= from_day)
    if training_df.isEmpty():
        return inference_df.withColumn(
            "predicted_type", F.lit(None).cast("string")
        ).drop("features")
    train_aircraft_type_model(training_df, folder)
    return predict_types(inference_df, folder).drop("features")
