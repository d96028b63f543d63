"""How long establishments stay open, and what decides it.

The curves are Kaplan-Meier estimates: establishments that are still open count
as at risk for as long as they were observed.  The hazard model puts activity,
place and age together, and gives an open establishment's chance to close within
a year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import compact_date, state_of
from cadastra.operators.cleaning import apply_rules, ascending_nulls_last, first_per_key
from cadastra.plans.silver import establishment_rules
from cadastra.sources.work import save_work
from cadastra.tables import ESTABLISHMENT_KEY, STATUS_CLOSED

EXTRACT_DATE = "2026-11-30"
DAYS_A_YEAR = 365
#: Ages from here on share one hazard.
OLDEST = 40


def life_spans(raw: DataFrame, extract_date: str = EXTRACT_DATE) -> DataFrame:
    """One row per valid establishment: its key, ``activity``, ``state``, the
    ``days`` it was open or observed, and whether it ``closed``.

    Of several versions the latest status date counts, then the smallest other
    columns as text.  Spans that would be negative are left out.
    """
    rest = [c for c in raw.columns if c not in (*ESTABLISHMENT_KEY, "dt_st_cadastral")]
    latest = first_per_key(apply_rules(raw, establishment_rules()), list(ESTABLISHMENT_KEY),
                           [F.col("dt_st_cadastral").desc(), *ascending_nulls_last(rest)])
    closed = F.col("st_cadastral").try_cast("int") == F.lit(STATUS_CLOSED)
    end = F.when(closed, compact_date("dt_st_cadastral")).otherwise(F.lit(extract_date).cast("date"))
    spans = latest.select(*ESTABLISHMENT_KEY, F.col("cod_cnaes").alias("activity"), state_of().alias("state"),
                          F.datediff(end, compact_date("dt_inicio")).alias("days"), closed.alias("closed"))
    return spans.where(F.col("days") >= 0)


def survival_curves(spans: DataFrame) -> DataFrame:
    """The share still open after each number of days, per activity and per state.

    Spans are counted per group and day first, so the running totals cover at
    most one row for each day of a group, however many establishments it has.
    """
    groups = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("activity", "state")]))
    daily = spans.select(groups.alias("g"), "days", "closed").groupBy("g.dimension", "g.value", "days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("closed").alias("closed"))
    group = Window.partitionBy("dimension", "value")
    at_risk = F.sum("ended").over(group.orderBy(F.col("days").desc()))
    steps = daily.withColumn("at_risk", at_risk).where(F.col("closed") > 0)
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("dimension", "value", "days", "at_risk", "closed", share.alias("survival"))


def yearly_hazards(spans: DataFrame) -> DataFrame:
    """Per activity division, state and age in full years: establishments ``at_risk``
    for the whole year or until they closed in it, and those that ``closed``."""
    age = F.least(F.floor(F.col("days") / DAYS_A_YEAR), F.lit(OLDEST)).cast("int")
    ended = spans.groupBy(F.substring("activity", 1, 2).alias("division"), "state", age.alias("age")).agg(
        F.count_if("closed").alias("closed"), F.count(F.lit(1)).alias("ended"))
    older = Window.partitionBy("division", "state").orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # Ages at which no span ended are filled in, since others were at risk then.
    reached = ended.groupBy("division", "state").agg(F.max("age").alias("last")).select(
        "division", "state", F.explode(F.sequence(F.lit(0), "last")).alias("age"))
    filled = reached.join(ended, ["division", "state", "age"], "left").fillna(0, ["closed", "ended"])
    at_risk = F.coalesce(F.sum("ended").over(older), F.lit(0)) + F.col("closed")
    return filled.withColumn("at_risk", at_risk).where("at_risk > 0").select("division", "state", "age", "at_risk", "closed")


@dataclass(frozen=True)
class HazardModel:
    """A fitted model with its log loss per establishment and year on the spans
    kept back, and that of one constant closure rate."""

    model: PipelineModel
    log_loss: float
    constant_log_loss: float


def _held_back(percent: int) -> Column:
    return F.pmod(F.xxhash64(*ESTABLISHMENT_KEY), F.lit(100)) < percent


def train_hazard_model(spans: DataFrame, held_back_percent: int = 20) -> HazardModel:
    """Fit the yearly closure rate on activity division, state and age.

    Training reads the counts of each combination instead of single
    establishments, so its cost doesn't grow with their number.
    """
    spans = save_work(spans, "life-spans").frame
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("closed").cast("double").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (F.col("at_risk") - F.col("closed")).cast("double").alias("weight"))))

    def weighted(part: DataFrame, name: str) -> DataFrame:
        cells = yearly_hazards(part).select("division", "state", F.col("age").cast("string").alias("age"), outcomes.alias("o"))
        return save_work(cells.select("division", "state", "age", "o.*").where("weight > 0"), name).frame

    train, test = weighted(spans.where(~_held_back(held_back_percent)), "train"), weighted(spans.where(_held_back(held_back_percent)), "test")
    names = ["division", "state", "age"]
    stages = [StringIndexer(inputCols=names, outputCols=[f"{n}_index" for n in names], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{n}_index" for n in names], outputCols=[f"{n}_vector" for n in names], handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{n}_vector" for n in names], outputCol="features"),
              LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100)]
    model = Pipeline(stages=stages).fit(train)
    rate = train.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]

    def loss(p: Column) -> Column:
        right = F.when(F.col("label") == 1, p).otherwise(1 - p)
        return -F.sum(F.col("weight") * F.log(F.greatest(right, F.lit(1e-12)))) / F.sum("weight")

    found = model.transform(test).agg(loss(vector_to_array("probability")[1]), loss(F.lit(rate))).first()
    return HazardModel(model, found[0], found[1])


def closure_within_a_year(model: HazardModel, spans: DataFrame) -> DataFrame:
    """Each open establishment's chance to close within its next year."""
    age = F.least(F.floor(F.col("days") / DAYS_A_YEAR), F.lit(OLDEST)).cast("int").cast("string")
    still_open = spans.where(~F.col("closed")).select(*ESTABLISHMENT_KEY, "activity", "state", "days",
                                                      F.substring("activity", 1, 2).alias("division"), age.alias("age"))
    return model.model.transform(still_open).select(*ESTABLISHMENT_KEY, "activity", "state", "days",
                                                    vector_to_array("probability")[1].alias("closure_probability"))
