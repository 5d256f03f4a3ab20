"""Acuity classifier on MLlib: sampling, patient-disjoint splits, readiness, imputation,
encoding, the class-balanced forest, the majority baseline, metrics and release gates.

Training and scoring run on executors with no row cap. What reaches the driver is
small by construction: imputation values, category lists, model parameters and one
row of metrics per evaluation.
"""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators.medians import exact_medians, value_counts
from wardflow.session import materialize, stored_once
from wardflow.schemas import CATEGORICAL_FEATURES, KEY, LABEL, NUMERIC_FEATURES, TRIAGE_FEATURES

SPLIT_SEED = 42
ROWS_IN_TASK = 1_000_000
FOREST = {"numTrees": 96, "maxDepth": 12, "minInstancesPerNode": 2, "seed": 42}


class NotReady(RuntimeError):
    """The training data is too small or too uniform to train and evaluate."""


# --- sampling and splitting ------------------------------------------------------------


def stable_sample(training: DataFrame, n: int = 4000) -> DataFrame:
    """The ``n`` labelled rows with the lowest xxHash64 of (patient_id, encounter_id).

    Spark's ``xxhash64`` uses seed 42 and chains columns (each column's hash seeds the
    next), so the hash is portable. ``capped`` tells whether more than ``n`` rows were
    eligible; the count is a scalar subquery, not a driver round trip.
    """
    eligible = training.where(
        F.col("patient_id").isNotNull() & F.col("encounter_id").isNotNull() & F.col(LABEL).isNotNull()
    ).withColumn("sample_hash", F.xxhash64("patient_id", "encounter_id"))
    rest = [c for c in [LABEL, *TRIAGE_FEATURES] if c not in KEY]
    ordered = eligible.orderBy("sample_hash", *KEY, *[F.col(c).asc_nulls_first() for c in rest]).limit(int(n))
    capped = eligible.select(F.count(F.lit(1))).scalar() > F.lit(int(n))
    return ordered.select(*KEY, LABEL, *TRIAGE_FEATURES, "sample_hash", capped.alias("capped"))


def patient_unit(patient: Column, seed: int) -> Column:
    """A repeatable number in [0, 1) from the patient id and a seed."""
    h = F.xxhash64(F.lit(f"split:{seed}"), patient)
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0


def group_split(
    training: DataFrame,
    fractions: Mapping[str, float] | None = None,
    seed: int = SPLIT_SEED,
    group: str = "patient_id",
) -> DataFrame:
    """Label each row with a split so that all rows of one patient share it.

    The split depends only on the patient id and the seed, so adding patients never
    moves an existing one. Fractions are of patients and hold within sampling error.
    """
    fractions = dict(fractions or {"train": 0.75, "test": 0.25})
    u = patient_unit(F.col(group), seed)
    bound = 0.0
    expr = None
    names = list(fractions)
    for name in names[:-1]:
        bound += fractions[name]
        expr = F.when(u < bound, name) if expr is None else expr.when(u < bound, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    rows = training.where(F.col(group).isNotNull() & F.col(LABEL).isNotNull())
    return rows.withColumn("split", expr)


def training_readiness(
    split: DataFrame, min_rows: int = 100, min_groups: int = 10, train: str = "train", test: str = "test"
) -> DataFrame:
    """One row: sizes, classes per split, patients in both splits, and ``ready``."""
    per_patient = split.groupBy("patient_id").agg(
        F.max((F.col("split") == train).cast("int")).alias("_tr"),
        F.max((F.col("split") == test).cast("int")).alias("_te"),
    )
    shared = per_patient.agg(F.count(F.when((F.col("_tr") == 1) & (F.col("_te") == 1), 1)).alias("shared_patients"))
    stats = split.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct(F.when(F.col("split") == train, F.col(LABEL))).cast("int").alias("train_classes"),
        F.countDistinct(F.when(F.col("split") == test, F.col(LABEL))).cast("int").alias("test_classes"),
    )
    parts = stats.select(
        "rows", "patients", "train_classes", "test_classes", F.lit(None).cast("bigint").alias("shared_patients")
    ).unionByName(
        shared.select(
            *[F.lit(None).cast(t).alias(c) for c, t in
              [("rows", "bigint"), ("patients", "bigint"), ("train_classes", "int"), ("test_classes", "int")]],
            F.col("shared_patients").cast("bigint"),
        )
    )
    row = parts.agg(*[F.max(c).alias(c) for c in ["rows", "patients", "train_classes", "test_classes", "shared_patients"]])
    ready = (
        (F.col("rows") >= min_rows)
        & (F.col("patients") >= min_groups)
        & (F.col("train_classes") >= 2)
        & (F.col("test_classes") >= 2)
        & (F.col("shared_patients") == 0)
    )
    return row.select(
        F.col("rows").cast("bigint"),
        F.col("patients").cast("bigint"),
        "train_classes",
        "test_classes",
        "shared_patients",
        F.coalesce(ready, F.lit(False)).alias("ready"),
    )


def require_ready(readiness: DataFrame) -> None:
    row = readiness.first()
    if not row["ready"]:
        raise NotReady(f"training data not ready: {row.asDict()}")


# --- imputation and encoding -----------------------------------------------------------


@dataclass
class FeatureModel:
    """Statistics learned from training rows: fill values, categories, scaling."""

    medians: dict[str, float]
    modes: dict[str, str | None]
    categories: dict[str, list[str]]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)


def fit_imputer(train: DataFrame) -> tuple[dict[str, float], dict[str, str | None]]:
    """Exact training medians of the numerics and modes of the categories (ties to the smallest value).

    Both come from one table of value counts, so no task holds all values of a column.
    """
    counts = stored_once(value_counts(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES), "feature-values")
    medians = exact_medians(counts)
    most_frequent = F.min_by("text", F.struct(-F.col("n"), F.col("text")))
    modes = dict(counts.where("text is not null").groupBy("name").agg(most_frequent).collect())
    return {c: medians.get(c) for c in NUMERIC_FEATURES}, {c: modes.get(c) for c in CATEGORICAL_FEATURES}


def impute(df: DataFrame, medians: Mapping[str, float], modes: Mapping[str, str | None]) -> DataFrame:
    """Numerics as doubles with nulls filled by the training median, categories by the mode."""
    nums = [
        F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c) for c in NUMERIC_FEATURES
    ]
    cats = [F.coalesce(F.col(c), F.lit(modes[c]).cast("string")).alias(c) for c in CATEGORICAL_FEATURES]
    return df.select(*KEY, *nums, *cats, LABEL)


def fit_categories(imputed_train: DataFrame) -> dict[str, list[str]]:
    """Categories of each categorical column by descending training frequency, then value."""
    parts = [
        imputed_train.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(c).alias("column"), "value", "n"
        )
        for c in CATEGORICAL_FEATURES
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    rows = counts.where(F.col("value").isNotNull()).orderBy("column", F.col("n").desc(), F.col("value")).collect()
    out: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
    for r in rows:
        out[r["column"]].append(r["value"])
    return out


def fit_scaling(imputed_train: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    row = imputed_train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_samp(c).alias(f"s_{c}") for c in NUMERIC_FEATURES],
    ).first()
    return {c: row[f"m_{c}"] for c in NUMERIC_FEATURES}, {c: row[f"s_{c}"] for c in NUMERIC_FEATURES}


def fit_features(train: DataFrame, scale: bool = False) -> FeatureModel:
    medians, modes = fit_imputer(train)
    imputed = impute(train, medians, modes)
    model = FeatureModel(medians, modes, fit_categories(imputed))
    if scale:
        model.means, model.stds = fit_scaling(imputed)
    return model


def _numerics(model: FeatureModel, scale: bool) -> dict[str, Column]:
    numerics = {c: F.col(c).cast("double") for c in NUMERIC_FEATURES}
    if scale:
        numerics = {c: (x - F.lit(model.means[c])) / F.lit(model.stds.get(c) or 1.0) for c, x in numerics.items()}
    return numerics


def _with_slots(imputed: DataFrame, model: FeatureModel) -> tuple[DataFrame, list[str]]:
    """Adds one sparse one-hot vector per categorical column and returns their names.

    Categories are looked up in a table, so the plan does not grow with their number. One that training
    has not seen, or none, has no slot. A column without any training category gets no vector.
    """
    learned = [c for c in CATEGORICAL_FEATURES if model.categories[c]]
    if not learned:
        return imputed, []
    numbers, slots = [f"{c}_number" for c in learned], [f"{c}_slots" for c in learned]
    numbered = imputed
    for c, number in zip(learned, numbers):
        indexer = StringIndexerModel.from_labels(model.categories[c], c, number, handleInvalid="keep")
        numbered = indexer.transform(numbered)
    return OneHotEncoder(inputCols=numbers, outputCols=slots).fit(numbered).transform(numbered), slots


def encode(imputed: DataFrame, model: FeatureModel, scale: bool = False) -> DataFrame:
    """``features``: an array of the 12 numerics (optionally standardized), then one-hot blocks."""
    rows, slots = _with_slots(imputed, model)
    features = F.concat(F.array(*_numerics(model, scale).values()), *[vector_to_array(c) for c in slots])
    return rows.select(*KEY, LABEL, features.alias("features"))


def featurize(df: DataFrame, model: FeatureModel, scale: bool = False) -> DataFrame:
    """``vector``: the same features as :func:`encode`, sparse, for fitting and scoring.

    A numeric that had no value in training counts as 0.
    """
    rows, slots = _with_slots(impute(df, model.medians, model.modes), model)
    numerics = [F.coalesce(x, F.lit(0.0)).alias(c) for c, x in _numerics(model, scale).items()]
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, *slots], outputCol="vector")
    vectors = assembler.transform(rows.select(*KEY, LABEL, *numerics, *slots))
    # Without the slots' names, which would travel with every plan.
    return vectors.select(*KEY, LABEL, "vector").withMetadata("vector", {})


# --- baseline, metrics and gates -------------------------------------------------------


def majority_baseline(train: DataFrame) -> DataFrame:
    """The most frequent training label (ties to the smallest), its rows and all rows."""
    counts = train.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(F.count(F.lit(1)).alias("label_rows"))
    total = F.sum("label_rows").over(Window.partitionBy())
    return (
        counts.select(F.col(LABEL).alias("predicted_triage_acuity"), "label_rows", total.alias("train_rows"))
        .orderBy(F.col("label_rows").desc(), F.col("predicted_triage_acuity").asc())
        .limit(1)
        .select(
            F.col("predicted_triage_acuity").cast("int"),
            F.col("label_rows").cast("bigint"),
            F.col("train_rows").cast("bigint"),
        )
    )


def classification_metrics(
    df: DataFrame, truth: str = "actual_triage_acuity", prediction: str = "predicted_triage_acuity",
    patient: str = "patient_id", by: tuple[str, ...] = (),
) -> DataFrame:
    """Accuracy, balanced accuracy and macro precision/recall/F1, with row and patient counts.

    One row, or one for each value of the columns ``by``. Macro means run over labels present in truth or
    predictions, balanced accuracy over labels present in truth. A zero denominator gives 0. ``df`` is
    read once: rows are first counted by patient, truth and prediction, and all else follows from that.
    """
    cell = F.struct(F.col(truth).alias("t"), F.col(prediction).alias("p"))
    cells = df.groupBy(*by, F.col(patient).alias("_patient"), cell.alias("cell")).agg(F.count("*").alias("n"))
    # A patient counts in the first of its cells only.
    of_patient = Window.partitionBy(*by, "_patient").orderBy("cell")
    first = ((F.row_number().over(of_patient) == 1) & F.col("_patient").isNotNull()).cast("bigint")
    cells = cells.withColumn("patients", first).groupBy(*by, "cell").agg(F.sum("n").alias("n"), F.sum("patients").alias("patients"))

    none = F.lit(0).cast("bigint")
    hits = F.when(F.col("cell.t") == F.col("cell.p"), F.col("n")).otherwise(none)
    as_truth = F.struct(F.col("cell.t").alias("label"), F.col("n").alias("truth_n"), none.alias("pred_n"), hits.alias("tp"), "patients")
    as_prediction = F.struct(F.col("cell.p").alias("label"), none.alias("truth_n"), F.col("n").alias("pred_n"), none.alias("tp"), none.alias("patients"))
    sums = [F.sum(c).alias(c) for c in ("truth_n", "pred_n", "tp", "patients")]
    labels = cells.select(*by, F.inline(F.array(as_truth, as_prediction))).groupBy(*by, "label").agg(*sums)

    precision = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0)
    recall = F.when(F.col("truth_n") > 0, F.col("tp") / F.col("truth_n")).otherwise(0.0)
    scored = labels.select(*by, "truth_n", "tp", "patients", precision.alias("p"), recall.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)

    def or_zero(value: Column, kind: str) -> Column:
        return F.coalesce(value, F.lit(0)).cast(kind)

    return scored.groupBy(*by).agg(
        or_zero(F.try_divide(F.sum("tp"), F.sum("truth_n")), "double").alias("accuracy"),
        or_zero(F.avg(F.when(F.col("truth_n") > 0, F.col("r"))), "double").alias("balanced_accuracy"),
        or_zero(F.avg("p"), "double").alias("precision_macro"),
        or_zero(F.avg("r"), "double").alias("recall_macro"),
        or_zero(F.avg(f1), "double").alias("f1_macro"),
        or_zero(F.sum("truth_n"), "bigint").alias("rows"),
        or_zero(F.sum("patients"), "bigint").alias("patients"),
    )


def _finite(x) -> bool:
    return x is not None and isinstance(x, (int, float)) and math.isfinite(x)


def passes_baseline(f1: float, balanced: float, base_f1: float, base_balanced: float) -> bool:
    """All four finite, macro-F1 strictly above the baseline and balanced accuracy not below."""
    if not all(_finite(v) for v in (f1, balanced, base_f1, base_balanced)):
        return False
    return f1 > base_f1 and balanced >= base_balanced


def champion_wins(candidate: Mapping[str, float], champion: Mapping[str, float] | None) -> bool:
    """Promote when there is no champion, or when the candidate is at least as good on both."""
    if champion is None:
        return True
    return (
        candidate["f1_macro"] >= champion["f1_macro"]
        and candidate["balanced_accuracy"] >= champion["balanced_accuracy"]
    )


def baseline_gate(candidate: DataFrame, baseline: DataFrame) -> DataFrame:
    """One row: the candidate's and baseline's F1 and balanced accuracy and ``passed``."""
    c = candidate.select(F.col("f1_macro"), F.col("balanced_accuracy"), F.lit(None).cast("double").alias("bf"),
                         F.lit(None).cast("double").alias("bb"))
    b = baseline.select(F.lit(None).cast("double").alias("f1_macro"), F.lit(None).cast("double").alias("balanced_accuracy"),
                        F.col("f1_macro").alias("bf"), F.col("balanced_accuracy").alias("bb"))
    row = c.unionByName(b).agg(
        F.max("f1_macro").alias("f1_macro"),
        F.max("balanced_accuracy").alias("balanced_accuracy"),
        F.max("bf").alias("baseline_f1_macro"),
        F.max("bb").alias("baseline_balanced_accuracy"),
    )

    def finite(col: str) -> Column:
        x = F.col(col)
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    passed = (
        finite("f1_macro") & finite("balanced_accuracy") & finite("baseline_f1_macro")
        & finite("baseline_balanced_accuracy")
        & (F.col("f1_macro") > F.col("baseline_f1_macro"))
        & (F.col("balanced_accuracy") >= F.col("baseline_balanced_accuracy"))
    )
    return row.withColumn("passed", F.coalesce(passed, F.lit(False)))


# --- fitting ---------------------------------------------------------------------------


def with_class_weights(encoded: DataFrame) -> DataFrame:
    """Zero-based label and weight rows / (classes x rows of the class).

    The class counts are one small aggregate (one row per class, five at most) joined
    back as a broadcast.
    """
    counts = encoded.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_class_rows"))
    everything = Window.partitionBy()
    weights = counts.select(
        LABEL,
        (
            F.sum("_class_rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_class_rows"))
        ).alias("weight"),
    )
    return encoded.join(F.broadcast(weights), LABEL, "inner").select(
        "*", (F.col(LABEL) - 1).cast("double").alias("label")
    )


def spread(encoded: DataFrame) -> DataFrame:
    """Training rows dealt over all cores, in an order that does not depend on how they were stored.

    Fitting a forest passes over its rows dozens of times. A small table lies in few files, and
    as many tasks would do all that work.
    """
    tasks = max(encoded.sparkSession.sparkContext.defaultParallelism, encoded.count() // ROWS_IN_TASK + 1)
    return encoded.repartition(tasks, *KEY).sortWithinPartitions(*KEY)


def forest(num_trees: int = 96, bootstrap: bool = True) -> RandomForestClassifier:
    params = dict(FOREST, numTrees=num_trees)
    return RandomForestClassifier(
        featuresCol="vector", labelCol="label", weightCol="weight", bootstrap=bootstrap, **params
    )


def predict(model, encoded: DataFrame) -> DataFrame:
    """Predicted acuity (1..5) for encoded rows."""
    scored = model.transform(encoded)
    return scored.select(*KEY, LABEL, (F.col("prediction") + 1).cast("int").alias("predicted_triage_acuity"))


@dataclass
class TrainedModel:
    features: FeatureModel
    model: object
    scale: bool = False

    def score(self, rows: DataFrame) -> DataFrame:
        return predict(self.model, featurize(rows, self.features, self.scale))


def train_forest(train: DataFrame, num_trees: int = 96, bootstrap: bool = True, scale: bool = False) -> TrainedModel:
    """Fit the class-balanced forest on training rows (features learned from them only)."""
    feats = fit_features(train, scale)
    encoded = spread(with_class_weights(featurize(train, feats, scale)))
    return TrainedModel(feats, forest(num_trees, bootstrap).fit(encoded), scale)


def held_out_predictions(trained: TrainedModel, test: DataFrame) -> DataFrame:
    scored = trained.score(test)
    return scored.select(
        *KEY, F.col(LABEL).alias("actual_triage_acuity"), "predicted_triage_acuity"
    )


def baseline_predictions(test: DataFrame, majority: int) -> DataFrame:
    return test.select(
        *KEY, F.col(LABEL).alias("actual_triage_acuity"), F.lit(int(majority)).alias("predicted_triage_acuity")
    )


def metrics_dict(df: DataFrame) -> dict:
    return classification_metrics(df).first().asDict()


def save_model(trained: TrainedModel, path: str) -> None:
    """Persist the fitted model; feature statistics travel as a one-row JSON table."""
    import json

    trained.model.write().save(f"{path}/model")
    session = SparkSession.getActiveSession()
    meta = {
        "medians": trained.features.medians,
        "modes": trained.features.modes,
        "categories": trained.features.categories,
        "means": trained.features.means,
        "stds": trained.features.stds,
        "scale": trained.scale,
    }
    session.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/features"
    )


def load_model(path: str) -> TrainedModel:
    import json

    from pyspark.ml.classification import RandomForestClassificationModel

    session = SparkSession.getActiveSession()
    meta = json.loads(session.read.text(f"{path}/features").first()[0])
    feats = FeatureModel(meta["medians"], meta["modes"], meta["categories"], meta["means"], meta["stds"])
    return TrainedModel(feats, RandomForestClassificationModel.load(f"{path}/model"), meta["scale"])


# --- model comparison ------------------------------------------------------------------


def candidates(gbt_rounds: int = 100) -> dict[str, tuple[object, bool]]:
    """Candidate estimators and whether they use standardized numerics."""
    return {
        "logistic_regression": (
            LogisticRegression(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=250,
                               regParam=0.01, family="multinomial"),
            True,
        ),
        "random_forest": (forest(96, True), False),
        "forest_no_bootstrap": (forest(80, False), False),
        "gradient_boosting": (
            OneVsRest(
                classifier=GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight",
                                         maxIter=gbt_rounds, stepSize=0.08, maxDepth=4, minInstancesPerNode=15,
                                         seed=42),
                featuresCol="vector", labelCol="label", weightCol="weight", parallelism=5,
            ),
            False,
        ),
    }


def compare_models(training: DataFrame, seed: int = SPLIT_SEED, gbt_rounds: int = 100) -> list[tuple]:
    """Fit every candidate on train, score validation, test the best one once."""
    split = materialize(group_split(training, {"train": 0.6, "validation": 0.2, "test": 0.2}, seed))
    require_ready(training_readiness(split, 150, 30, "train", "validation"))
    train = split.where(F.col("split") == "train")
    val = split.where(F.col("split") == "validation")
    test = split.where(F.col("split") == "test")
    results = []
    fitted = {}
    for name, (est, scale) in candidates(gbt_rounds).items():
        feats = fit_features(train, scale)
        encoded = spread(with_class_weights(featurize(train, feats, scale)))
        start = time.perf_counter()
        model = est.fit(encoded)
        seconds = time.perf_counter() - start
        trained = TrainedModel(feats, model, scale)
        m = metrics_dict(held_out_predictions(trained, val))
        fitted[name] = trained
        results.append([name, m["f1_macro"], m["balanced_accuracy"], seconds])
    majority = majority_baseline(train).first()["predicted_triage_acuity"]
    mb = metrics_dict(baseline_predictions(val, majority))
    best = sorted(results, key=lambda r: (-r[1], r[3]))[0][0]
    tm = metrics_dict(held_out_predictions(fitted[best], test))
    out = []
    for name, f1, bal, seconds in results:
        chosen = name == best
        out.append((name, f1, bal, seconds, chosen, tm["f1_macro"] if chosen else None,
                    tm["balanced_accuracy"] if chosen else None))
    out.append(("majority_baseline", mb["f1_macro"], mb["balanced_accuracy"], 0.0, False, None, None))
    return out


COMPARISON_SCHEMA = (
    "model string, val_f1_macro double, val_balanced_accuracy double, fit_seconds double, selected boolean, "
    "test_f1_macro double, test_balanced_accuracy double"
)
