"""Model training and evaluation on the training tables.

Tabular: every dataset gets linear models fitted in closed form from
sufficient statistics. Every partition sums its own training rows in numpy
(one matrix product per group and Arrow batch), and one grouped aggregate
adds those partial rows, so a dataset holding a third of the rows still
spreads over every task; the result holds per dataset, split part and class
the count, the feature sums and the feature cross products. A small numpy solve per dataset turns
those few rows into weights, and a join scores the selection and test rows
with higher-order functions on the JVM side. The number of Spark jobs does
not grow with the number of datasets, and no dataset's rows meet in one task.

Each model is a weight matrix over one feature vector ``z`` per row, so every
family (linear discriminant, Gaussian naive Bayes, ridge regression, the
majority class or training mean) scores with the same dot product: the
predicted class is the row of largest score, the predicted value the single
score. Models are fitted twice: on the extra part to be compared on the
selection part, which picks each dataset's model, and on the whole training
part (extra + selection) to be reported on the test part.

Time series: forecasters expressed as joins on exact series positions
(last value, seasonal last value, mean of the last window), chosen per
dataset by their error on the held-out test part.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import strip
from runlens.operators.sampling import train_test_selection_split
from runlens.operators.series import SERIES, early_count, positioned
from runlens.session import checkpoint_dir

NUMERIC_FEATURES = ["x1", "x2", "x3", "x4", "x5", "x6", "rooms"]
# One-hot slots of the furnished category (stripped, lower-cased): the most
# frequent categories of a dataset have one each, the last is for all others.
CATEGORY_SLOTS = 8

# Layout of z: intercept, numeric values (missing as 0), missing flags,
# category one-hot, squared numeric values. Linear models use the first
# LINEAR_WIDTH entries; naive Bayes also uses the squares.
P = len(NUMERIC_FEATURES)
X_AT, M_AT, HOT_AT, SQ_AT = 1, 1 + P, 1 + 2 * P, 1 + 2 * P + CATEGORY_SLOTS
LINEAR_WIDTH = SQ_AT
WIDTH = SQ_AT + P

# Model families per kind, in order of preference when selection scores tie.
CLASSIFIERS = ("linear_discriminant", "naive_bayes", "majority_class")
REGRESSORS = ("ridge_regression", "ridge_numeric", "training_mean")
CONSTANT = {"classification": "majority_class", "regression": "training_mean"}
# A family is chosen over the constant model if its mean lead on the selection part exceeds this many standard errors.
SURE_LEAD = 1.645  # one-sided 95 %
METRIC = {"classification": "accuracy", "regression": "r2"}


def category() -> Column:
    return F.coalesce(F.lower(strip("furnished")), F.lit(""))


def with_category_slot(df: DataFrame) -> DataFrame:
    """Adds ``category`` and ``slot``, its rank among those of its dataset."""
    named = df.withColumn("category", category())
    order = Window.partitionBy("dataset_id").orderBy(F.col("count").desc(), "category")
    ranks = named.groupBy("dataset_id", "category").count().withColumn(
        "slot", F.least(F.row_number().over(order) - 1, F.lit(CATEGORY_SLOTS - 1))
    )
    return named.join(ranks.drop("count"), ["dataset_id", "category"])


def feature_vector() -> Column:
    """The z vector of each training row."""
    vals = []
    flags = []
    for c in NUMERIC_FEATURES:
        v = F.col(c).cast("double")
        missing = v.isNull() | F.isnan(v)
        vals.append(F.when(missing, F.lit(0.0)).otherwise(v))
        flags.append(missing.cast("double"))
    hot = [(F.col("slot") == i).cast("double") for i in range(CATEGORY_SLOTS)]
    return F.array(F.lit(1.0), *vals, *flags, *hot, *[v * v for v in vals])


def prepared_rows(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Usable training rows with kind, class / target, split part and z.

    part is extra, selection or test; classification rows need a label and
    regression rows a target (rows without one are not used).
    """
    keep = ["kind", "cls", "target", *NUMERIC_FEATURES, "furnished"]
    split, _ = train_test_selection_split(rows, seed=seed, keep=keep)
    y = F.col("target").cast("double")
    usable = (F.col("kind") == "classification") | (y.isNotNull() & ~F.isnan(y))
    return with_category_slot(split.filter(usable)).select(
        "row_id", "dataset_id", "kind", F.col("split").alias("part"),
        F.when(F.col("kind") == "classification", F.col("cls")).alias("cls"),
        F.when(F.col("kind") == "regression", y).otherwise(F.lit(0.0)).alias("y"),
        feature_vector().alias("z"), "category", "slot",
    )


STAT_KEYS = ["dataset_id", "kind", "part", "cls"]
_TRI = np.triu_indices(LINEAR_WIDTH - 1)
# Sum columns of the partial rows: sums of z (s), upper-triangle cross
# products of the linear features (q) and sums of z * y (r).
SUM_COLUMNS = {
    "s": [f"s{i}" for i in range(WIDTH - 1)],
    "q": [f"q{k}" for k in range(len(_TRI[0]))],
    "r": [f"r{i}" for i in range(LINEAR_WIDTH - 1)],
}
_ALL_SUMS = ["n", *SUM_COLUMNS["s"], *SUM_COLUMNS["q"], *SUM_COLUMNS["r"], "sy"]
PARTIAL_SCHEMA = ", ".join(
    [f"{k} string" for k in STAT_KEYS] + ["n bigint"] + [f"{c} double" for c in _ALL_SUMS[1:]]
)


def _partial_sums(batches):
    """Per partition: for every (dataset, kind, part, class) met, the count,
    the sums of z, the upper triangle of the linear cross products and the
    sums of z * y, accumulated over the partition's Arrow batches with one
    matrix product per group and batch."""
    acc: dict[tuple, np.ndarray] = {}
    zcols = [f"z{i}" for i in range(WIDTH)]
    for pdf in batches:
        for key, g in pdf.groupby(STAT_KEYS, sort=False):
            z = g[zcols].to_numpy(dtype=float)
            y = g["y"].to_numpy(dtype=float)
            lin = z[:, 1:LINEAR_WIDTH]
            part = np.concatenate([[len(g)], z[:, 1:].sum(axis=0), (lin.T @ lin)[_TRI], lin.T @ y, [y.sum()]])
            acc[key] = acc[key] + part if key in acc else part
    out = pd.DataFrame([v for v in acc.values()], columns=_ALL_SUMS)
    keys = pd.DataFrame(list(acc.keys()), columns=STAT_KEYS)
    out = pd.concat([keys, out], axis=1)
    out["n"] = out["n"].astype("int64")
    yield out


def sufficient_stats(data: DataFrame) -> DataFrame:
    """Per dataset, training part and class: n, sums of z, upper-triangle
    sums of z_a * z_b over the linear features and sums of z * y.

    Each partition first sums its own rows in numpy (the per-row work stays
    vectorised); the Spark aggregate then only adds the partial rows, at
    most one per group and partition. Regression rows carry the class ''.
    """
    train = data.filter(F.col("part") != "test").selectExpr(
        *STAT_KEYS[:3], "coalesce(cls, '') AS cls", *[f"z[{i}] AS z{i}" for i in range(WIDTH)], "y"
    )
    partial = train.mapInPandas(_partial_sums, PARTIAL_SCHEMA)
    stats = partial.groupBy(*STAT_KEYS).agg({c: "sum" for c in _ALL_SUMS})

    def packed(name: str) -> str:
        return "array(" + ", ".join(f"`sum({c})`" for c in SUM_COLUMNS[name]) + f") AS {name}"

    return stats.selectExpr(*STAT_KEYS, "`sum(n)` AS n", packed("s"), packed("q"), packed("r"), "`sum(sy)` AS sy")


MODEL_SCHEMA = (
    "dataset_id string, kind string, stage string, model string, n_fit bigint, "
    "classes array<string>, weights array<array<double>>, usual string, usual_value double"
)


def _moments(g: pd.DataFrame) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, float]:
    """(n, S, Q, R, sum y) of some stats rows: S = sums of z (with S[0] = n),
    Q = the full linear cross-product matrix, R = sums of z * y."""
    n = float(g["n"].sum())
    s = np.concatenate([[n], np.sum(np.stack(g["s"].to_numpy()), axis=0)])
    upper = np.sum(np.stack(g["q"].to_numpy()), axis=0)
    inner = np.zeros((LINEAR_WIDTH - 1, LINEAR_WIDTH - 1))
    inner[np.triu_indices(LINEAR_WIDTH - 1)] = upper
    q = np.zeros((LINEAR_WIDTH, LINEAR_WIDTH))
    q[1:, 1:] = inner + np.triu(inner, 1).T
    q[0, :] = s[:LINEAR_WIDTH]
    q[:, 0] = s[:LINEAR_WIDTH]
    r = np.concatenate([[float(g["sy"].sum())], np.sum(np.stack(g["r"].to_numpy()), axis=0)])
    return n, s, q, r, float(g["sy"].sum())


def _ridge(q: np.ndarray, r: np.ndarray, idx: np.ndarray) -> np.ndarray:
    """Ridge solution on the features ``idx`` (0 = intercept, not penalised)."""
    a = q[np.ix_(idx, idx)]
    scale = np.trace(a[1:, 1:]) / max(len(idx) - 1, 1) if len(idx) > 1 else 0.0
    pen = np.eye(len(idx)) * (1e-4 * scale + 1e-9)
    pen[0, 0] = 0.0
    w = np.zeros(WIDTH)
    w[idx] = np.linalg.lstsq(a + pen, r[idx], rcond=None)[0]
    return w


def _regressors(g: pd.DataFrame) -> list[tuple[str, list, list]]:
    n, _, q, r, sy = _moments(g)
    mean = np.zeros(WIDTH)
    mean[0] = sy / n
    full = np.arange(LINEAR_WIDTH)
    numeric = np.arange(HOT_AT)
    return [
        ("ridge_regression", None, [_ridge(q, r, full).tolist()]),
        ("ridge_numeric", None, [_ridge(q, r, numeric).tolist()]),
        ("training_mean", None, [mean.tolist()]),
    ]


def _classifiers(g: pd.DataFrame) -> list[tuple[str, list, list]]:
    per = {c: _moments(part) for c, part in g.groupby("cls", sort=True)}
    classes = sorted(per)
    counts = np.array([per[c][0] for c in classes])
    total = counts.sum()
    prior = np.log(counts / total)
    # Majority class: most training rows, ties by least class text.
    major = min(classes, key=lambda c: (-per[c][0], c))
    majority = [[1.0 if c == major else 0.0] + [0.0] * (WIDTH - 1) for c in classes]

    # Linear discriminant: class means and the pooled within-class covariance.
    lin = slice(1, LINEAR_WIDTH)
    means = np.stack([per[c][1][lin] / per[c][0] for c in classes])
    scatter = sum(per[c][2][lin, lin] - per[c][0] * np.outer(m, m) for c, m in zip(classes, means))
    cov = scatter / max(total - len(classes), 1.0)
    cov += np.eye(len(cov)) * (1e-3 * np.mean(np.diag(cov)) + 1e-9)
    prec = np.linalg.pinv(cov)
    lda = []
    for k, m in enumerate(means):
        w = np.zeros(WIDTH)
        w[lin] = prec @ m
        w[0] = -0.5 * m @ prec @ m + prior[k]
        lda.append(w.tolist())

    # Gaussian naive Bayes on the numeric features, missing values imputed
    # with the training mean of the feature.
    xs, ms, sq = slice(X_AT, M_AT), slice(M_AT, HOT_AT), slice(SQ_AT, WIDTH)
    sx = np.stack([per[c][1][xs] for c in classes])
    sm = np.stack([per[c][1][ms] for c in classes])
    sxx = np.stack([per[c][1][sq] for c in classes])
    present = counts.sum() - sm.sum(axis=0)
    mu = np.divide(sx.sum(axis=0), present, out=np.zeros(P), where=present > 0)
    cm = (sx + sm * mu) / counts[:, None]
    var = np.maximum((sxx + sm * mu**2) / counts[:, None] - cm**2, 0.0)
    var = var + 1e-3 * max(float(var.max()), 1e-12)
    nb = []
    for k in range(len(classes)):
        v, m = var[k], cm[k]
        w = np.zeros(WIDTH)
        w[sq] = -0.5 / v
        w[xs] = m / v
        w[ms] = -0.5 * mu**2 / v + m * mu / v
        w[0] = float(np.sum(-0.5 * m**2 / v - 0.5 * np.log(2 * math.pi * v))) + prior[k]
        nb.append(w.tolist())
    return [
        ("linear_discriminant", classes, lda),
        ("naive_bayes", classes, nb),
        ("majority_class", classes, majority),
    ]


def _fit_dataset(g: pd.DataFrame) -> pd.DataFrame:
    """All families of one dataset, fitted on extra (stage selection) and on
    extra + selection (stage final), from that dataset's stats rows. ``usual``
    and ``usual_value`` are what the constant model, the last family, predicts."""
    ds, kind = g["dataset_id"].iloc[0], g["kind"].iloc[0]
    out = []
    for stage, parts in (("selection", ("extra",)), ("final", ("extra", "selection"))):
        sub = g[g["part"].isin(parts)]
        if sub.empty or sub["n"].sum() == 0:
            continue
        fits = _classifiers(sub) if kind == "classification" else _regressors(sub)
        _, classes, constant = fits[-1]
        first = [w[0] for w in constant]
        usual = (classes[int(np.argmax(first))], None) if classes else (None, first[0])
        for model, classes, weights in fits:
            out.append((ds, kind, stage, model, int(sub["n"].sum()), classes, weights, *usual))
    columns = ["dataset_id", "kind", "stage", "model", "n_fit", "classes", "weights", "usual", "usual_value"]
    return pd.DataFrame(out, columns=columns)


def fit_models(data: DataFrame) -> DataFrame:
    """Weights of every family per dataset and stage (a small table)."""
    return sufficient_stats(data).groupBy("dataset_id").applyInPandas(_fit_dataset, MODEL_SCHEMA)


def _dot(w: Column, z: Column) -> Column:
    return F.aggregate(F.zip_with(w, z, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def predictions(data: DataFrame, models: DataFrame) -> DataFrame:
    """Selection rows scored by the selection-stage models and test rows by
    the final models: one row per (row, family) with predicted / predicted_value.

    ``models`` is read back from its saved table, so the planner sizes it from
    its files: broadcast when small, a sort-merge join otherwise.
    """
    rows = data.filter(F.col("part") != "extra").withColumn(
        "stage", F.when(F.col("part") == "test", F.lit("final")).otherwise(F.lit("selection"))
    )
    j = rows.join(models.drop("kind", "n_fit"), ["dataset_id", "stage"])
    scores = F.transform("weights", lambda w: _dot(w, F.col("z")))
    best = F.array_position(scores, F.array_max(scores)).cast("int")
    return j.select(
        "row_id", "dataset_id", "kind", "part", "model", "cls", "y", "usual", "usual_value",
        F.when(F.col("kind") == "classification", F.element_at("classes", best)).alias("predicted"),
        F.when(F.col("kind") == "regression", F.element_at(scores, 1)).alias("predicted_value"),
    )


def metrics(pred: DataFrame) -> DataFrame:
    """Per dataset and family: selection and test metric (accuracy or r2), the
    test size, and whether the family surely beats the constant model on the
    selection part, by the gains of single rows. One aggregate plus a fold of two parts."""
    acc = F.avg((F.col("predicted") == F.col("cls")).cast("double"))
    y, yhat = F.col("y"), F.col("predicted_value")
    r2 = 1 - F.try_divide(F.sum((y - yhat) ** 2), F.var_pop(y) * F.count(y))
    right = lambda guess: (F.col(guess) == F.col("cls")).cast("double")
    gain = F.when(F.col("kind") == "classification", right("predicted") - right("usual")).otherwise(
        (y - F.col("usual_value")) ** 2 - (y - yhat) ** 2
    )
    sure = F.avg(gain) > SURE_LEAD * F.stddev_samp(gain) / F.sqrt(F.count(gain))
    per_part = pred.groupBy("dataset_id", "kind", "model", "part").agg(
        F.when(F.first("kind") == "classification", acc).otherwise(r2).alias("metric"),
        F.coalesce(sure, F.lit(False)).alias("sure"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_part.groupBy("dataset_id", "kind", "model").agg(
        F.max(F.when(F.col("part") == "selection", F.col("metric"))).alias("selection_metric"),
        F.bool_or((F.col("part") == "selection") & F.col("sure")).alias("beats_constant"),
        F.max(F.when(F.col("part") == "test", F.col("metric"))).alias("test_metric"),
        F.max(F.when(F.col("part") == "test", F.col("n"))).alias("n_test"),
    )


def _preference(model: Column) -> Column:
    order = list(CLASSIFIERS) + list(REGRESSORS)
    return F.coalesce(*[F.when(model == m, F.lit(i)) for i, m in enumerate(order)], F.lit(len(order)))


def chosen_models(evaluation: DataFrame) -> DataFrame:
    """The evaluation of the model that each dataset uses."""
    w = Window.partitionBy("dataset_id").orderBy(
        (F.col("beats_constant") | F.col("model").isin(*CONSTANT.values())).desc(),
        F.col("selection_metric").desc_nulls_last(), _preference(F.col("model"))
    )
    return evaluation.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


class TabularModels:
    """Trained models of every tabular dataset, saved under ``model_dir``.

    ``data`` holds the split rows with their features, saved once for fitting,
    choosing and predicting; ``models`` holds one row per dataset, stage and family (the saved
    weights); ``evaluation`` one row per dataset and family with its
    selection and test metric; ``chosen`` the family each dataset uses.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, model_dir: str, seed: int = 42):
        base = model_dir.rstrip("/")
        prepared = prepared_rows(rows, seed)
        prepared.write.parquet(f"{base}/rows")
        self.data = spark.read.schema(prepared.schema).parquet(f"{base}/rows")
        self.data.select("dataset_id", "category", "slot").distinct().write.parquet(f"{base}/categories")
        fit_models(self.data).write.parquet(f"{base}/models")
        self.models = spark.read.parquet(f"{base}/models")
        metrics(predictions(self.data, self.models)).write.parquet(f"{base}/evaluation")
        self.evaluation = spark.read.parquet(f"{base}/evaluation")
        self.chosen = chosen_models(self.evaluation)

    def scores(self) -> DataFrame:
        """One row per dataset: the chosen model's test score against the
        constant model (majority class / training mean) as baseline."""
        const = self.evaluation.filter(
            F.col("model") == F.when(F.col("kind") == "classification", F.lit(CONSTANT["classification"])).otherwise(
                F.lit(CONSTANT["regression"])
            )
        ).select("dataset_id", F.col("test_metric").alias("baseline"))
        fitted = self.models.filter(F.col("stage") == "final").groupBy("dataset_id").agg(F.max("n_fit").alias("n_train"))
        return self.chosen.join(const, "dataset_id").join(fitted, "dataset_id").select(
            "dataset_id", "kind", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
            F.col("test_metric").alias("score"), "baseline",
        )

    def test_predictions(self) -> DataFrame:
        """(dataset_id, actual, predicted) of each classifier's chosen model on its test part."""
        pick = self.chosen.filter(F.col("kind") == "classification").select("dataset_id", "model")
        pred = predictions(self.data.filter(F.col("part") == "test"), self.models.join(pick, ["dataset_id", "model"]))
        return pred.select("dataset_id", F.col("cls").alias("actual"), "predicted")

    def leaderboard(self) -> DataFrame:
        """Every family per dataset ranked by its test metric, ties by model name."""
        w = Window.partitionBy("dataset_id").orderBy(F.col("test_metric").desc_nulls_last(), "model")
        return self.evaluation.select(
            "dataset_id", "model", F.row_number().over(w).cast("int").alias("rank"),
            F.when(F.col("kind") == "classification", F.lit(METRIC["classification"])).otherwise(
                F.lit(METRIC["regression"])
            ).alias("metric_name"),
            F.col("test_metric").alias("metric_value"),
        )


def train_tabular_models(
    spark: SparkSession, rows: DataFrame, model_dir: str, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(scores, test predictions) of each dataset's chosen model; the weights
    of every model are saved under ``model_dir/models`` with their dataset id."""
    trained = TabularModels(spark, rows, model_dir, seed)
    return trained.scores(), trained.test_predictions()


def score_rows(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Each row's prediction by the model that was saved for its dataset in ``model_dir``.

    Only features are read. A category that the training rows lacked counts as a
    rare one. Rows of datasets without a model are left out.
    """
    models, evaluation, categories = (spark.read.parquet(f"{model_dir.rstrip('/')}/{x}") for x in ("models", "evaluation", "categories"))
    chosen = chosen_models(evaluation).select("dataset_id", "kind", "model")
    named = rows.withColumn("category", category()).join(categories, ["dataset_id", "category"], "left")
    data = named.withColumn("slot", F.coalesce("slot", F.lit(CATEGORY_SLOTS - 1))).join(chosen.select("dataset_id", "kind"), "dataset_id")
    data = data.select(
        "row_id", "dataset_id", "kind", F.lit("test").alias("part"), F.lit(None).cast("string").alias("cls"), F.lit(0.0).alias("y"), feature_vector().alias("z")
    )
    found = predictions(data, models.join(chosen.drop("kind"), ["dataset_id", "model"]))
    return found.select("row_id", "dataset_id", F.col("predicted").alias("predicted_label"), "predicted_value")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("dataset_id", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def evaluation_leaderboard(spark: SparkSession, rows: DataFrame, model_dir: str, seed: int = 42) -> DataFrame:
    """Every model family per dataset ranked by its test metric (higher is better)."""
    return TabularModels(spark, rows, model_dir, seed).leaderboard()


# Seasonal period by observation spacing (seconds): hourly -> a day, daily -> a week.
SEASONS = {3600: 24, 86400: 7}
DEFAULT_PREDICTION_LENGTH = 12
WINDOW = 7


def _spacing(pos: DataFrame) -> DataFrame:
    """Per series the least positive spacing between consecutive points."""
    a = pos.select(*SERIES, "position", "timestamp")
    b = a.select(*SERIES, (F.col("position") - 1).alias("position"), F.col("timestamp").alias("next_ts"))
    d = a.join(b, [*SERIES, "position"]).select(
        *SERIES, (F.unix_seconds("next_ts") - F.unix_seconds("timestamp")).alias("dt")
    ).filter(F.col("dt") > 0)
    return d.groupBy(*SERIES).agg(F.min("dt").alias("dt"))


def _forecasts(history: DataFrame, spacing: DataFrame, horizon: DataFrame) -> DataFrame:
    """Forecasts of the three forecasters for steps 1..h after each series'
    history (history rows: series, position, timestamp, target; positions 1..n)."""
    n = history.groupBy(*SERIES).agg(F.max("position").alias("n"), F.max("timestamp").alias("last_ts"))
    s = spacing.withColumn(
        "season",
        F.coalesce(*[F.when(F.col("dt") == k, F.lit(v)) for k, v in SEASONS.items()], F.lit(1)),
    )
    steps = n.join(s, SERIES).join(horizon, "dataset_id").select(
        *SERIES, "n", "last_ts", "dt", "season", F.explode(F.sequence(F.lit(1), F.col("h"))).alias("step")
    )
    last = history.join(n, SERIES).filter(F.col("position") == F.col("n")).select(*SERIES, F.col("target").alias("last_value"))
    win = history.join(n, SERIES).filter(F.col("position") > F.col("n") - WINDOW).groupBy(*SERIES).agg(
        F.avg("target").alias("window_mean")
    )
    src_pos = F.col("n") - F.col("season") + F.pmod(F.col("step") - 1, F.col("season")) + 1
    seasonal_src = steps.select(*SERIES, "step", src_pos.alias("position"))
    seasonal = seasonal_src.join(history.select(*SERIES, "position", "target"), [*SERIES, "position"], "left").select(
        *SERIES, "step", F.col("target").alias("seasonal_value")
    )
    j = steps.join(last, SERIES, "left").join(win, SERIES, "left").join(seasonal, [*SERIES, "step"], "left")
    ts = F.timestamp_seconds(F.unix_seconds("last_ts") + F.col("step") * F.coalesce(F.col("dt"), F.lit(3600)))
    return j.select(
        *SERIES, "step", ts.alias("timestamp"),
        F.col("last_value").alias("naive"),
        F.coalesce("seasonal_value", "last_value").alias("seasonal_naive"),
        F.col("window_mean").alias("window_mean"),
    )


FORECASTERS = ("naive", "seasonal_naive", "window_mean")


def forecast_series(points: DataFrame, manifest: DataFrame, train: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(forecasts, backtest): each forecaster is scored by mean absolute error
    on every series' test part (the late 1 - train share); the best per
    dataset then forecasts prediction_length steps after the full history.

    The numbered points are saved once, as every forecaster starts from them."""
    observed = points.filter(F.col("target").isNotNull())
    checkpoint_dir(points.sparkSession)
    pos = positioned(observed).select(*SERIES, "timestamp", "target", "position", "n").checkpoint()
    spacing = _spacing(pos)
    pl = manifest.select(
        F.coalesce(F.when(F.trim("dataset_id") != "", F.col("dataset_id")), F.col("name")).alias("dataset_id"),
        "prediction_length",
    ).groupBy("dataset_id").agg(F.max("prediction_length").alias("pl"))
    ids = observed.select("dataset_id").distinct().join(pl, "dataset_id", "left").select(
        "dataset_id", F.coalesce("pl", F.lit(DEFAULT_PREDICTION_LENGTH)).alias("pl")
    )
    # Backtest: history = early part, horizon = the test rows of each series.
    k = early_count(F.col("n"), train)
    early = pos.filter(F.col("position") <= k)
    test = pos.filter(F.col("position") > k).select(*SERIES, (F.col("position") - k).alias("step"), F.col("target").alias("actual"))
    h_test = test.groupBy("dataset_id").agg(F.max("step").alias("h"))
    back = _forecasts(early.select(*SERIES, "position", "timestamp", "target"), spacing, h_test).join(test, [*SERIES, "step"])
    backtest = back.groupBy("dataset_id").agg(
        *[F.avg(F.abs(F.col(f) - F.col("actual"))).alias(f) for f in FORECASTERS], F.count(F.lit(1)).alias("n_test")
    )
    errors = F.array(*[F.struct(F.col(f).alias("mae"), F.lit(f).alias("model")) for f in FORECASTERS])
    best = backtest.select(
        "dataset_id", "n_test",
        F.array_min(F.filter(errors, lambda e: e["mae"].isNotNull()))["model"].alias("model"),
        *FORECASTERS,
    )
    full = _forecasts(pos.select(*SERIES, "position", "timestamp", "target"), spacing, ids.withColumnRenamed("pl", "h"))
    chosen = full.join(best.select("dataset_id", F.coalesce("model", F.lit("naive")).alias("model")), "dataset_id", "left")
    chosen = chosen.withColumn("model", F.coalesce("model", F.lit("naive")))
    value = F.coalesce(*[F.when(F.col("model") == f, F.col(f)) for f in FORECASTERS])
    forecasts = chosen.select(*SERIES, "step", "timestamp", "model", value.alias("forecast"))
    return forecasts, best

