"""A decision tree classifier that predicts the weather code from a day's other measures."""

import json

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit, pmod, xxhash64

from skyledger.models.saved import SavedModel
from skyledger.operators.days import nullify_non_finite
from skyledger.operators.skew import estimate_task_count
from skyledger.schema import CONTINUOUS_MEASURES, MAX_TEMP, MIN_TEMP, WEATHER_CODE

# Tree training holds per-class statistics in each task. The international table has 100 codes, so a column
# above this cardinality cannot contain weather codes and is rejected.
MAX_CLASSES = 2000


def filter_valid_inputs(observations: DataFrame) -> DataFrame:
    """Keep rows with a date and finite values for all eight continuous measures."""
    return nullify_non_finite(observations).dropna(
        subset=["date", *CONTINUOUS_MEASURES]
    )


def _features() -> Column:
    """Build the feature vector: the measures, the month, and half the daily temperature range (a cloud cover proxy)."""
    return array_to_vector(
        expr(
            f"array({', '.join(CONTINUOUS_MEASURES)}, month(date), {MAX_TEMP} / 2 - {MIN_TEMP} / 2)"
        )
    )


def train_code_model(df: DataFrame, model_dir: str) -> str | None:
    """Fit and save the model on labelled rows from ``filter_valid_inputs``; return None if there are none."""
    labelled = df.where(f"{WEATHER_CODE} IS NOT NULL")
    codes = sorted(
        code
        for (code,) in labelled.select(WEATHER_CODE).distinct().take(MAX_CLASSES + 1)
    )
    if len(codes) > MAX_CLASSES:
        raise ValueError(f"{WEATHER_CODE} has more than {MAX_CLASSES} distinct values")
    if not codes:
        return None

    # Limit partition size: training caches each partition as one block and rereads it for every tree level.
    if (num_partitions := estimate_task_count(labelled)) > 1:
        bucket = pmod(xxhash64(*labelled.columns), lit(64 * num_partitions))
        labelled = labelled.withColumn("_lot", bucket).repartition(
            num_partitions, "_lot"
        )

    label = (array_position(lit(codes), col(WEATHER_CODE)) - 1).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(codes))}}
    train_df = labelled.select(
        _features().alias("features"), label.alias("label", metadata=label_metadata)
    )
    depth = max(7, len(codes).bit_length() + 3)
    bins = max(96, min(2 * len(codes), 512))
    tree = DecisionTreeClassifier(
        impurity="entropy", maxDepth=depth, maxBins=bins, minInstancesPerNode=8, seed=0
    )
    SavedModel(df.sparkSession, model_dir).save(
        tree.fit(train_df), notes=json.dumps(codes)
    )
    return model_dir


def predict_codes(df: DataFrame, model_dir: str | None) -> DataFrame:
    """Add ``predicted_code`` to rows from ``filter_valid_inputs``; it is null if there is no model."""
    if model_dir is None:
        return df.withColumn("predicted_code", lit(None).cast("int"))
    saved_model = SavedModel(df.sparkSession, model_dir)
    codes = json.loads(saved_model.notes())
    tree = saved_model.load(DecisionTreeClassificationModel)
    scored = tree.transform(df.withColumn("features", _features()))
    return scored.select(
        *df.columns,
        get(lit(codes), col("prediction").cast("int")).alias("predicted_code"),
    )
