"""A closure-risk model over valid establishments, trained with Spark ML.

Labels are the closed (status 8) and active (status 2) establishments;
features are the activity division (first two digits of the main activity),
the state, whether the row is a head office and the age in years at the
extract date.  Training and scoring are distributed: indexers collect only
the distinct feature values, and logistic regression aggregates gradients
over partitions.  A deterministic hash of the key holds out a share of the
rows for evaluation, so reruns give the same split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import state_of
from cadastra.sources.work import require_checkpoint_dir
from cadastra.plans.concurrent import run_together
from cadastra.tables import ESTABLISHMENT_KEY, STATUS_ACTIVE, STATUS_CLOSED

EXTRACT_DATE = "2026-11-30"


def closure_features(est: DataFrame, extract_date: str = EXTRACT_DATE) -> DataFrame:
    """Feature columns of valid establishments, and the label where known."""
    st = F.col("st_cadastral")
    return est.select(
        *ESTABLISHMENT_KEY,
        state_of().alias("uf"),
        "cod_cnaes",
        F.substring("cod_cnaes", 1, 2).alias("division"),
        # A row that doesn't say what it is counts as a branch.
        F.col("identificador_mtz_fil").eqNullSafe(F.lit("1")).cast("double").alias("head_office"),
        (F.datediff(F.lit(extract_date).cast("date"), "dt_inicio") / F.lit(365.25)).alias("age_years"),
        F.when(st == F.lit(STATUS_CLOSED), 1.0).when(st == F.lit(STATUS_ACTIVE), 0.0).alias("label"),
    )


def _holdout(fraction_pct: int) -> F.Column:
    return F.pmod(F.xxhash64(*ESTABLISHMENT_KEY), F.lit(100)) < F.lit(fraction_pct)


@dataclass
class ClosureModel:
    """A fitted pipeline and its hold-out evaluation: area under the ROC
    curve, log loss, and the log loss of always predicting the training
    closure rate, the baseline any useful model must beat."""

    model: PipelineModel
    test_auc: float
    test_rows: int
    test_log_loss: float
    baseline_log_loss: float
    test_closure_rate: float
    test_mean_probability: float


REG_PARAMS = (0.001, 0.01, 0.1, 1.0)
AUC_BINS = 1000


def _pipeline(reg_param: float) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["uf", "division"], outputCols=["uf_idx", "division_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["uf_idx", "division_idx"], outputCols=["uf_vec", "division_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["uf_vec", "division_vec", "head_office", "age_years"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])


def _clipped_probability() -> F.Column:
    return F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-12)), F.lit(1 - 1e-12))


def _log_loss(p: F.Column, y: F.Column) -> F.Column:
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def binned_auc(scored: DataFrame, bins: int = AUC_BINS) -> float:
    """Area under the ROC curve from per-bin counts of positives and negatives.

    Scores are grouped into ``bins`` equal-width probability bins by one
    aggregation; only the bin counts, at most ``bins`` rows, reach the
    driver.  Rows sharing a bin count as ties.
    """
    b = F.least(F.floor(_clipped_probability() * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(b.alias("bin")).agg(
        F.sum(F.col("label")).alias("pos"), F.sum(1 - F.col("label")).alias("neg")).collect()
    pos_total = sum(r["pos"] for r in counts)
    neg_total = sum(r["neg"] for r in counts)
    if pos_total == 0 or neg_total == 0:
        return float("nan")
    area, neg_below = 0.0, 0.0
    for r in sorted(counts, key=lambda r: r["bin"]):
        area += r["pos"] * (neg_below + 0.5 * r["neg"])
        neg_below += r["neg"]
    return area / (pos_total * neg_total)


def train_closure_model(est: DataFrame, holdout_pct: int = 20, reg_params=REG_PARAMS,
                        validation_pct: int = 25) -> ClosureModel:
    """Fit the pipeline on labelled rows outside the hold-out and evaluate it
    on the hold-out.

    The regularisation strength is chosen by log loss on a validation part
    of the training rows, so features without signal are shrunk towards the
    base rate instead of fitting noise; the chosen setting is then refitted
    on all training rows; the candidate fits run concurrently.  Evaluation
    uses DataFrame aggregations only.  The
    labelled features are checkpointed once in the session's checkpoint
    folder, which must be set.
    """
    require_checkpoint_dir(est.sparkSession)
    # Every fit passes over the features several times; a reliable checkpoint
    # keeps those passes from re-validating the raw rows.
    labelled = closure_features(est).where(F.col("label").isNotNull()).checkpoint()
    train = labelled.where(~_holdout(holdout_pct))
    test = labelled.where(_holdout(holdout_pct))
    bucket = F.pmod(F.xxhash64(*ESTABLISHMENT_KEY, F.lit("validation")), F.lit(100))
    fit_part, validation = train.where(bucket >= validation_pct), train.where(bucket < validation_pct)
    y = F.col("label")

    def validation_loss(reg: float):
        def task() -> float:
            scored = _pipeline(reg).fit(fit_part).transform(validation)
            return scored.agg(F.avg(_log_loss(_clipped_probability(), y))).first()[0]
        return task

    losses = dict(zip(reg_params, run_together([validation_loss(r) for r in reg_params])))
    best = min(losses, key=lambda r: (losses[r], -r))
    model = _pipeline(best).fit(train)
    scored = model.transform(test)
    base_rate = train.agg(F.avg("label")).first()[0]
    b = F.lit(min(max(base_rate, 1e-12), 1 - 1e-12))
    m = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(_log_loss(_clipped_probability(), y)).alias("log_loss"),
        F.avg(_log_loss(b, y)).alias("baseline"), F.avg(y).alias("rate"),
        F.avg(_clipped_probability()).alias("mean_p")).first()
    return ClosureModel(model, binned_auc(scored), int(m["n"]), float(m["log_loss"]), float(m["baseline"]),
                        float(m["rate"]), float(m["mean_p"]))


def score_active(model: PipelineModel, est: DataFrame) -> DataFrame:
    """Closure probability of every active establishment."""
    active = closure_features(est).where(F.col("label") == F.lit(0.0))
    scored = model.transform(active)
    return scored.select(*ESTABLISHMENT_KEY, "uf", "cod_cnaes", "age_years",
                         vector_to_array("probability")[1].alias("closure_probability"))
