"""Exact distributions, clustering sweeps, ties in histories and saved models."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from tripsight.plans import predictive

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 6, (4, 3))
    points = np.concatenate([c + rng.normal(0, 1, (n, 3)) for c, n in zip(centres, (700, 400, 150, 50))])
    return spark.createDataFrame([tuple(map(float, p)) for p in points], "a double, b double, c double").cache()


def test_saved_completion_models_score_the_same(spark, tmp_path):
    day = dt.datetime(2024, 9, 1)
    features = list(predictive.COMPLETION_FEATURES)
    rows = [("train" if i < 80 else "test", f"b{i}", day + dt.timedelta(hours=i), *[(i * (j + 3)) % 7 for j in range(len(features))], i % 7 % 2) for i in range(120)]
    schema = ", ".join(["split string, booking_id string, booking_ts timestamp_ntz", *(f"{f} int" for f in features), "label int"])
    matrix = predictive.write_feature_tables(spark.createDataFrame(rows, schema), str(tmp_path / "features"))
    assert spark.read.parquet(str(tmp_path / "features/split=train")).count() == 80 and matrix.columns[0] == "split"
    models = predictive.fit_completion_models(matrix, trees=3, save_dir=str(tmp_path / "models"))
    saved = {name: PipelineModel.load(str(tmp_path / "models" / name)) for name in models}
    score = lambda m: sorted(map(tuple, predictive.score_completion(matrix, m).collect()))
    assert score(models) == score(saved) and len(score(saved)) == 80
    assert tuple(spark.read.parquet(str(tmp_path / "models/training")).first()) == (80, day, day + dt.timedelta(hours=79))
    assert models["random_forest"].stages[-1].getCacheNodeIds()  # or every level would walk each tree from its root again


def test_stored_scores_run_the_model_once(spark):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def model(x):
        runs.add(1)
        return x / 10

    scored = predictive.stored_scores(spark.range(10).select((F.col("id") % 2).alias("label"), model("id").alias("probability")))
    assert scored.where("probability >= 0.5").count() == 5 and scored.groupBy("label").avg("probability").count() == 2
    assert runs.value == 10
