"""Logistic regression shared by the binary classifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.runtime import materialise, create_temp_dir


def with_predicted_probability(
    df: DataFrame, examples: DataFrame, estimator: LogisticRegression, output_col: str
) -> DataFrame:
    """Fit on the `features` and boolean `label` of `examples`, and add the probability to `df`.

    If `examples` doesn't contain both classes, no model is fitted and every row gets the
    Laplace-smoothed positive rate.
    """
    training = materialise(
        examples.select("features", F.col("label").cast("double")), "examples"
    )
    total, positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return df.withColumn(output_col, F.lit((positives + 1) / (total + 2)))
    # A freshly fitted model references its session, which can't always be serialised for tasks.
    # Saving and reloading the model drops that reference.
    path = f"{create_temp_dir(df.sparkSession, 'logistic')}/model"
    estimator.fit(training).save(path)
    model = LogisticRegressionModel.load(path)
    scored = model.setRawPredictionCol("").setPredictionCol("").transform(df)
    probability = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return scored.select(*df.columns, probability.alias(output_col))
