"""Predictive jobs: time split, leak-checked features, completion and fare models.

Customer history is computed on all rows before the split (it only looks
at earlier rows), target encodings are fitted on the training period
only, and models are Spark ML pipelines (median imputation fitted on
train, standard scaling, then the estimator), trained and scored on the
cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsight import schema as S
from tripsight.functions import expressions as E
from tripsight.operators import boosting
from tripsight.operators import encoding as ENC
from tripsight.operators import evaluation as EV
from tripsight.operators.features import add_time_features
from tripsight.operators.forest import fit_forest
from tripsight.operators.history import add_customer_history
from tripsight.session import scratch_path
from tripsight.sources.sinks import stored

TRAIN_END = dt.datetime(2024, 9, 30, 23, 59, 59)
TEST_START = dt.datetime(2024, 10, 1, 0, 0, 0)
PLACE_COLUMNS = ["pickup_location", "drop_location"]

VEHICLE_FLAGS = ["vehicle_auto", "vehicle_mini", "vehicle_sedan", "vehicle_bike",
                 "vehicle_premier_sedan", "vehicle_ebike", "vehicle_xl"]

# Completion features and the columns each one is derived from.
COMPLETION_FEATURES = {
    "hour": ["booking_ts"], "day_of_week": ["booking_ts"], "month": ["booking_ts"],
    "is_weekend": ["booking_ts"], "avg_vtat": ["avg_vtat"], "avg_ctat": ["avg_ctat"],
    "customer_prior_rides": ["customer_id", "booking_ts"],
    "customer_prior_completion_rate": ["customer_id", "booking_ts"],
    "customer_prior_cancellation_rate": ["customer_id", "booking_ts"],
    "pickup_location_enc": ["pickup_location"], "drop_location_enc": ["drop_location"],
    "time_slot_enc": ["booking_ts"], "months_since_first": ["booking_ts", "customer_id"],
    **{v: ["vehicle_type"] for v in VEHICLE_FLAGS},
}
# Sources a feature may name even though they are on the excluded list: the
# customer id only keys history that is computed from earlier rows.
KEY_ONLY_SOURCES = {"customer_id"}

FARE_FEATURES = ["ride_distance", "hour", "day_of_week", "month", "pickup_location_enc",
                 "drop_location_enc", *VEHICLE_FLAGS]


MATRIX_KEYS = ("split", "booking_id", "booking_ts", "label")


class LeakError(ValueError):
    """A feature is derived from an outcome column or from whole-history totals."""


def check_no_leak(features: dict[str, list[str]], excluded=S.OUTCOME_COLUMNS) -> None:
    """Fail when a feature is, or is derived from, an excluded column."""
    bad = {f for f, srcs in features.items()
           if f in excluded or any(s in excluded and s not in KEY_ONLY_SOURCES for s in srcs)}
    if bad:
        raise LeakError(f"features derived from excluded columns: {sorted(bad)}")


def check_matrix(matrix: DataFrame, features=COMPLETION_FEATURES, keys=MATRIX_KEYS) -> DataFrame:
    """Fail when a matrix has a column that isn't a declared feature, or that is an outcome."""
    extra = {c for c in matrix.columns if c not in keys and (c not in features or c in S.OUTCOME_COLUMNS)}
    if extra:
        raise LeakError(f"columns that are no checked features: {sorted(extra)}")
    return matrix


def split_label(ts: str = "booking_ts", train_end=TRAIN_END, test_start=TEST_START) -> F.Column:
    t = F.col(ts)
    return (F.when(t <= F.lit(train_end).cast("timestamp_ntz"), "train")
             .when(t >= F.lit(test_start).cast("timestamp_ntz"), "test"))


def completion_split_profile(fs: DataFrame, train_end=TRAIN_END, test_start=TEST_START) -> DataFrame:
    """Rows, date range and completed share of the train and test sides."""
    d = fs.withColumn("split", split_label(train_end=train_end, test_start=test_start))
    g = (d.filter(F.col("split").isNotNull()).groupBy("split")
          .agg(F.count(F.lit(1)).alias("rows"), F.to_date(F.min("booking_ts")).alias("first_date"),
               F.to_date(F.max("booking_ts")).alias("last_date"),
               E.pct(E.count_where(F.col("is_completed")), F.count(F.lit(1))).alias("completed_pct")))
    domain = fs.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    disjoint = F.lit(train_end < test_start)
    return (domain.join(g, "split", "left")
                  .select("split", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                          "first_date", "last_date", "completed_pct", disjoint.alias("disjoint")))


def location_target_encoding(fs: DataFrame, smoothing: float = 10.0,
                             train_end=TRAIN_END) -> DataFrame:
    """Smoothed completion-rate encoding of pickup and drop places from training rows."""
    train = fs.filter(F.col("booking_ts") <= F.lit(train_end).cast("timestamp_ntz"))
    return ENC.fit_target_encoding(train, F.col("is_completed"), PLACE_COLUMNS, smoothing)


def completion_feature_matrix(fs: DataFrame, train_end=TRAIN_END, test_start=TEST_START,
                              encoding: DataFrame | None = None) -> DataFrame:
    """One leak-checked feature row per train or test booking, with its label."""
    check_no_leak(COMPLETION_FEATURES)
    enc = encoding if encoding is not None else stored(location_target_encoding(fs, train_end=train_end), "place-encoding")
    # Places are encoded before the rows are dealt out by customer, and times split up afterwards, so that few bytes move.
    rows = ENC.apply_target_encoding(fs, enc, PLACE_COLUMNS).select(
        "customer_id", "booking_id", "booking_ts", "avg_vtat", "avg_ctat", "vehicle_type", "is_completed", "is_cancelled",
        "pickup_location_enc", "drop_location_enc")
    rows = add_time_features(add_customer_history(rows, first=True))
    rows = rows.withColumns({
        "months_since_first": (E.month_index("booking_ts") - E.month_index("first_booking_date")).cast("int"),
        "split": split_label(train_end=train_end, test_start=test_start)}).filter(F.col("split").isNotNull())
    return check_matrix(rows.select(
        "split", "booking_id", "booking_ts", "hour", "day_of_week", "month",
        F.col("is_weekend").cast("int").alias("is_weekend"), "avg_vtat", "avg_ctat",
        "customer_prior_rides", "customer_prior_completion_rate",
        "customer_prior_cancellation_rate", "pickup_location_enc", "drop_location_enc",
        E.slot_code("time_slot").cast("int").alias("time_slot_enc"), "months_since_first",
        *ENC.one_hot("vehicle_type", S.VEHICLE_TYPES, VEHICLE_FLAGS),
        F.col("is_completed").cast("int").alias("label")))


def feature_null_leak_audit(matrix: DataFrame) -> DataFrame:
    """Completed share among training rows where each feature is null versus present."""
    train = matrix.filter(F.col("split") == "train")
    feats = list(COMPLETION_FEATURES)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).isNull().alias("is_null"))
                      for f in feats])
    g = (train.select("label", F.explode(pairs).alias("p")).select("p.*", "label")
              .groupBy("feature", "is_null")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("completed_rate")))
    per = g.groupBy("feature").agg(
        F.abs(F.max(F.when(F.col("is_null"), F.col("completed_rate")))
              - F.max(F.when(~F.col("is_null"), F.col("completed_rate")))).alias("leak_gap"))
    return g.join(per, "feature")


def _class_weights(train: DataFrame, label: str = "label") -> F.Column:
    """Balanced weights n / (2 * n_class) from the training label counts."""
    row = train.agg(F.count(F.lit(1)).alias("n"), E.count_where(F.col(label) == 1).alias("p")).first()
    n, pos = row["n"], row["p"]
    neg = n - pos
    w1 = n / (2.0 * pos) if pos else 1.0
    w0 = n / (2.0 * neg) if neg else 1.0
    return F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))


def _preprocess(features: list[str]) -> list:
    imputed = [f"{f}__i" for f in features]
    return [Imputer(inputCols=features, outputCols=imputed, strategy="median", relativeError=0.001),
            VectorAssembler(inputCols=imputed, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)]


def _as_double(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumns({f: F.col(f).cast("double") for f in features})


def _fitted(estimator, features: list[str], train: DataFrame) -> PipelineModel:
    """A model of the training rows with its imputation and scaling."""
    prepare = Pipeline(stages=_preprocess(features)).fit(train)
    forest = isinstance(estimator, RandomForestClassifier | RandomForestRegressor)
    model = fit_forest(train, prepare, estimator) if forest else estimator.fit(prepare.transform(train))
    return PipelineModel([*prepare.stages, model])


_MODEL_CACHE: dict[tuple, PipelineModel] = {}

def fit_completion_models(matrix: DataFrame, *, trees: int = 200, max_depth: int = 10,
                          seed: int = 42, save_dir: str | None = None,
                          cache_key: tuple | None = None) -> dict[str, PipelineModel]:
    """Fit the logistic and random-forest completion models on the training rows.

    The logistic model uses an L2 penalty equal in strength to C = 1 on the
    class-weighted loss (regParam = 1 / training rows, as the weights sum
    to the row count). With ``save_dir``, the models are saved there, and the number of
    training rows and their first and last booking time in its table ``training``.
    """
    feats = list(COMPLETION_FEATURES)
    train = _as_double(matrix.filter(F.col("split") == "train"), feats)
    train = train.withColumn("weight", _class_weights(train)).withColumn(
        "label", F.col("label").cast("double")).cache()
    n_train = train.count()
    models = {}
    for name in ("logistic", "random_forest"):
        key = cache_key + (name, trees, max_depth, seed) if cache_key else None
        if key and key in _MODEL_CACHE:
            models[name] = _MODEL_CACHE[key]
            continue
        if name == "logistic":
            est = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                     regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                     standardization=False, maxIter=1000)
        else:
            est = RandomForestClassifier(featuresCol="features", labelCol="label",
                                         weightCol="weight", numTrees=trees, maxDepth=max_depth,
                                         featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True)
        models[name] = _fitted(est, feats, train)
        if key:
            _MODEL_CACHE[key] = models[name]
    if save_dir:
        save_models(models, save_dir)
        train.agg(F.count(F.lit(1)).alias("rows"), F.min("booking_ts").alias("first_booking"),
                  F.max("booking_ts").alias("last_booking")).write.mode("overwrite").parquet(f"{save_dir}/training")
    train.unpersist()
    return models


def save_models(models: dict[str, PipelineModel], path: str) -> None:
    """Write each model with its imputation and scaling under its name; ``PipelineModel.load`` reads it back."""
    for name, model in models.items():
        model.write().overwrite().save(f"{path}/{name}")


def write_feature_tables(matrix: DataFrame, path: str) -> DataFrame:
    """Write the train and the test rows of a feature matrix to folders of their own, and return both as read back."""
    matrix.write.partitionBy("split").parquet(path)
    return matrix.sparkSession.read.parquet(path).select(matrix.columns)


def score_completion(matrix: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Test-row probabilities of completion from each model."""
    feats = list(COMPLETION_FEATURES)
    test = _as_double(matrix.filter(F.col("split") == "test"), feats)
    out = None
    for name, model in models.items():
        p = vector_to_array(F.col("probability"))[1]
        scored = model.transform(test).select(
            F.lit(name).alias("model"), "booking_id", "booking_ts", F.col("label").cast("int"),
            p.alias("probability"), (p >= 0.5).cast("int").alias("prediction"))
        out = scored if out is None else out.unionByName(scored)
    return out


def stored_scores(scored: DataFrame) -> DataFrame:
    """Write scored rows to a new folder and read them back, so that metrics needn't run the models again for every pass."""
    path = scratch_path(scored.sparkSession, "scores")
    scored.write.parquet(path)
    return scored.sparkSession.read.parquet(path)


def completion_boosted_model(matrix: DataFrame, path: str) -> DataFrame:
    """Fit boosted trees on the train rows and explain the score of every test row.

    Trip times are missing for rides that never ran, and trees can tell the median that stands in for them. Where avg_ctat
    contributes most, the score mainly says whether the ride took place, which isn't known beforehand.

    Under ``path``, model holds the fitted model, scores the test rows and contributions each feature's mean contribution.
    """
    feats = list(COMPLETION_FEATURES)
    model = boosting.fit_boosted_trees(matrix.filter(F.col("split") == "train"), feats)
    save_models({"model": model}, path)
    scored = boosting.explained_scores(matrix.filter(F.col("split") == "test").drop("split"), feats, f"{path}/model")
    scored.select("booking_id", "booking_ts", "label", "probability", "base_score", "contributions").write.parquet(f"{path}/scores")
    scored = matrix.sparkSession.read.parquet(f"{path}/scores")
    boosting.mean_contributions(scored, feats).write.parquet(f"{path}/contributions")
    return scored


def completion_auc_gap(matrix: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Whether the forest ranks test bookings better than the logistic model by more than chance."""
    rows = _as_double(matrix.filter(F.col("split") == "test"), list(COMPLETION_FEATURES))
    kept = ["label"]
    for name, model in models.items():  # both scores end up on the same row
        rows = model.transform(rows).withColumn(name, vector_to_array(F.col("probability"))[1])
        kept.append(name)
        rows = rows.select(*COMPLETION_FEATURES, *kept)
    return EV.auc_gap_interval(stored_scores(rows.select(kept)), "random_forest", "logistic")


def completion_classifier_metrics(scored: DataFrame) -> DataFrame:
    """Ranking and threshold metrics of each model on the test rows."""
    counts = EV.score_counts(scored, "probability", "label", by=["model"])
    rank = EV.ranking_metrics(counts, by=["model"])
    rep = EV.class_report(scored, by=["model"])
    m = rep.join(rank, "model")
    r4 = ["roc_auc", "avg_precision", "precision_1", "recall_1", "f1_1", "precision_0",
          "recall_0", "f1_0"]
    return m.select("model", "n_test", "positives",
                    *[F.round(F.coalesce(F.col(c), F.lit(0.0)), 4).alias(c) for c in r4],
                    "tp", "fp", "tn", "fn")


def completion_roc_pr_curves(scored: DataFrame) -> DataFrame:
    counts = EV.score_counts(scored, "probability", "label", by=["model"])
    return EV.curves(counts, "probability", by=["model"])


def model_comparison_gate(metrics: DataFrame) -> DataFrame:
    """AUC band of each model and whether a stronger second-stage model is warranted."""
    auc = F.col("roc_auc")
    band = (F.when(auc >= 0.75, "strong").when(auc >= 0.65, "moderate")
             .when(auc >= 0.55, "weak").otherwise("near-random"))
    m = metrics.select("model", "roc_auc")
    from pyspark.sql import Window
    w = Window.partitionBy()
    best = F.max("roc_auc").over(w)
    gap = (F.max(F.when(F.col("model") == "random_forest", auc)).over(w)
           - F.max(F.when(F.col("model") == "logistic", auc)).over(w))
    return m.select("model", "roc_auc", band.alias("auc_band"), best.alias("best_auc"),
                    gap.alias("auc_gap"), ((best < 0.70) & (gap < 0.03)).alias("stage2_warranted"))


def feature_importances(model: PipelineModel, features=None, top: int = 15) -> list[tuple]:
    """(rank, feature, importance) of the forest's top features, ties by name."""
    features = features or list(COMPLETION_FEATURES)
    imp = model.stages[-1].featureImportances.toArray()
    pairs = sorted(zip(features, imp), key=lambda t: (-t[1], t[0]))[:top]
    return [(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)]


# ---------------------------------------------------------------- fare models

def fare_matrix(fs: DataFrame, train_end=TRAIN_END, test_start=TEST_START,
                encoding: DataFrame | None = None) -> DataFrame:
    """Completed rides of each side with fare features and target."""
    enc = encoding if encoding is not None else stored(location_target_encoding(fs, train_end=train_end), "place-encoding")
    rows = (fs.withColumn("split", split_label(train_end=train_end, test_start=test_start))
              .filter(F.col("split").isNotNull() & F.col("is_completed")
                      & F.col("booking_value").isNotNull()))
    rows = ENC.apply_target_encoding(rows, enc, PLACE_COLUMNS)
    return rows.select("split", "booking_id", "vehicle_type", "ride_distance", "hour", "day_of_week",
                       "month", "pickup_location_enc", "drop_location_enc",
                       *ENC.one_hot("vehicle_type", S.VEHICLE_TYPES, VEHICLE_FLAGS),
                       F.col("booking_value").alias("label"))


def fit_fare_models(matrix: DataFrame, *, trees: int = 200, max_depth: int = 10, seed: int = 42,
                    save_dir: str | None = None, cache_key: tuple | None = None,
                    names: tuple[str, ...] = ("linear", "random_forest")) -> dict[str, PipelineModel]:
    """Fit unpenalised least squares and a 200-tree forest (all features per split), or those named."""
    train = _as_double(matrix.filter(F.col("split") == "train"), FARE_FEATURES).cache()
    models = {}
    for name in names:
        key = cache_key + ("fare", name, trees, max_depth, seed) if cache_key else None
        if key and key in _MODEL_CACHE:
            models[name] = _MODEL_CACHE[key]
            continue
        est = (LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                                standardization=False)
               if name == "linear" else
               RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees,
                                     maxDepth=max_depth, featureSubsetStrategy="all", seed=seed, cacheNodeIds=True))
        models[name] = _fitted(est, FARE_FEATURES, train)
        if key:
            _MODEL_CACHE[key] = models[name]
    if save_dir:
        save_models({f"fare_{name}": model for name, model in models.items()}, save_dir)
    train.unpersist()
    return models


def fare_predictions(matrix: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    test = _as_double(matrix.filter(F.col("split") == "test"), FARE_FEATURES)
    out = None
    for name, model in models.items():
        s = model.transform(test).select(F.lit(name).alias("model"), "booking_id", "vehicle_type",
                                         F.col("label").alias("actual"),
                                         F.col("prediction").alias("predicted"))
        out = s if out is None else out.unionByName(s)
    return out.withColumn("residual", F.col("actual") - F.col("predicted"))


def fare_model_report(matrix: DataFrame, predictions: DataFrame) -> DataFrame:
    n_train = matrix.filter(F.col("split") == "train").count()
    rep = EV.regression_report(predictions, by=["model"], label="actual", prediction="predicted")
    return rep.select("model", F.lit(n_train).cast("long").alias("n_train"),
                      F.col("n").alias("n_test"), F.round("mae", 2).alias("mae"),
                      F.round("rmse", 2).alias("rmse"), F.round("r2", 4).alias("r2"))


# ---------------------------------------------------------------- request scoring

REQUEST_FEATURES = ["hour", "day_of_week", "time_slot_enc", "pickup_location_enc",
                    "drop_location_enc", *VEHICLE_FLAGS]


def _request_features(df: DataFrame, ts: str, enc: DataFrame) -> DataFrame:
    t = F.col(ts)
    d = df.withColumns({"hour": F.hour(t), "day_of_week": F.weekday(t),
                        "time_slot_enc": E.slot_code(E.time_slot(F.hour(t)))})
    d = ENC.apply_target_encoding(d, enc, PLACE_COLUMNS)
    return d.select("*", *ENC.one_hot("vehicle_type", S.VEHICLE_TYPES, VEHICLE_FLAGS))


def score_ride_requests(fs: DataFrame, requests: DataFrame, train_end=TRAIN_END) -> DataFrame:
    """Completion probability of each distinct ride request from a model of past bookings."""
    enc = stored(location_target_encoding(fs, train_end=train_end), "place-encoding")
    train = fs.filter(F.col("booking_ts") <= F.lit(train_end).cast("timestamp_ntz"))
    train = _as_double(_request_features(train, "booking_ts", enc), REQUEST_FEATURES)
    train = stored(train.select(*REQUEST_FEATURES, F.col("is_completed").cast("double").alias("label")), "request-training")
    train = train.withColumn("weight", _class_weights(train))
    model = Pipeline(stages=_preprocess(REQUEST_FEATURES) + [
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.0, maxIter=200, standardization=False)]).fit(train)
    req = requests.dropDuplicates(["request_id"])
    feats = _as_double(_request_features(req, "requested_at", enc), REQUEST_FEATURES)
    scored = model.transform(feats)
    return scored.select("request_id", "customer_id", "requested_at",
                         F.hour("requested_at").alias("hour"),
                         F.weekday("requested_at").alias("day_of_week"),
                         vector_to_array(F.col("probability"))[1].alias("completion_probability"))


def save_fare_quoting(fs: DataFrame, path: str, train_end=TRAIN_END) -> None:
    """Fit the linear fare model on past rides and save it with the place encoding that it reads."""
    location_target_encoding(fs, train_end=train_end).write.mode("overwrite").parquet(f"{path}/encoding")
    encoding = fs.sparkSession.read.parquet(f"{path}/encoding")
    fit_fare_models(fare_matrix(fs, train_end=train_end, encoding=encoding), save_dir=path, names=("linear",))


def request_fare_quotes(requests: DataFrame, path: str) -> DataFrame:
    """Estimated fare of each distinct request from the model and encoding saved under ``path``.

    A missing distance takes the median of the training rides, an unknown place the mean encoding;
    a missing or unknown vehicle type sets no vehicle flag.
    """
    encoding = requests.sparkSession.read.parquet(f"{path}/encoding")
    rows = requests.dropDuplicates(["request_id"]).withColumns({
        "ride_distance": F.col("est_distance_km"), "hour": F.hour("requested_at"),
        "day_of_week": F.weekday("requested_at"), "month": F.month("requested_at")})
    rows = ENC.apply_target_encoding(rows, encoding, PLACE_COLUMNS)
    rows = rows.select("*", *ENC.one_hot("vehicle_type", S.VEHICLE_TYPES, VEHICLE_FLAGS))
    quoted = PipelineModel.load(f"{path}/fare_linear").transform(_as_double(rows, FARE_FEATURES))
    return quoted.select("request_id", "customer_id", "requested_at", "vehicle_type", "est_distance_km",
                         F.col("prediction").alias("estimated_fare"))
