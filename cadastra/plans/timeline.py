"""Time series of openings and closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import month_label, state_of
from cadastra.operators.aggregates import share
from cadastra.tables import STATUS_ACTIVE, STATUS_CLOSED

EXTRACT_DATE = "2026-11-30"


def _closed() -> F.Column:
    return F.col("st_cadastral") == F.lit(STATUS_CLOSED)


def closures_by_month(est: DataFrame) -> DataFrame:
    """Closed establishments per month of their status date and state."""
    return (est.where(_closed())
            .groupBy(month_label("dt_st_cadastral").alias("ano_mes"), state_of().alias("uf"))
            .agg(F.count(F.lit(1)).alias("closures")))


def net_openings_by_month(est: DataFrame) -> DataFrame:
    """Openings, closures and their difference per calendar month.

    Each row yields an opening event and, when closed, a closure event; both
    are counted in one aggregation over a single scan, with no join.
    """
    events = est.select(F.explode(F.array(
        F.struct(month_label("dt_inicio").alias("ano_mes"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.when(_closed(), F.struct(month_label("dt_st_cadastral").alias("ano_mes"),
                                   F.lit(0).alias("o"), F.lit(1).alias("c"))),
    )).alias("e")).where(F.col("e").isNotNull())
    g = events.groupBy(F.col("e.ano_mes").alias("ano_mes")).agg(
        F.sum("e.o").cast("bigint").alias("openings"), F.sum("e.c").cast("bigint").alias("closures"))
    return g.withColumn("net", F.col("openings") - F.col("closures"))


def cumulative_openings_by_state(est: DataFrame) -> DataFrame:
    """Openings per state and month with the running total up to that month."""
    counts = est.groupBy(state_of().alias("uf"), month_label("dt_inicio").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("openings"))
    w = Window.partitionBy("uf").orderBy("ano_mes").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("cumulative", F.sum("openings").over(w).cast("bigint"))


def openings_growth_by_state(est: DataFrame) -> DataFrame:
    """Year-over-year change in openings per state; the previous year is found
    by value, not by position, so gaps between years count as 0."""
    counts = est.groupBy(state_of().alias("uf"), F.year("dt_inicio").alias("year")).agg(
        F.count(F.lit(1)).alias("openings"))
    prev_year = Window.partitionBy("uf").orderBy("year").rangeBetween(-1, -1)
    with_prev = counts.withColumn(
        "previous", F.coalesce(F.sum("openings").over(prev_year), F.lit(0)).cast("bigint"))
    growth = F.when(F.col("previous") != 0,
                    (F.col("openings") - F.col("previous")).cast("double") / F.col("previous"))
    return with_prev.select("uf", F.col("year").cast("int").alias("year"), "openings", "previous",
                            growth.alias("growth"))


def rolling_openings_by_municipality(est: DataFrame, months: int = 12) -> DataFrame:
    """Openings per municipality and month, with the total over that month and
    the ``months - 1`` calendar months before it."""
    counts = est.groupBy("cod_municipio", month_label("dt_inicio").alias("ano_mes"),
                         (F.year("dt_inicio") * 12 + F.month("dt_inicio")).alias("idx")).agg(
        F.count(F.lit(1)).alias("openings"))
    w = Window.partitionBy("cod_municipio").orderBy("idx").rangeBetween(-(months - 1), 0)
    return counts.select("cod_municipio", "ano_mes", "openings",
                         F.sum("openings").over(w).cast("bigint").alias("rolling_12m"))


def opening_seasonality(est: DataFrame) -> DataFrame:
    """Share of all openings falling in each calendar month.  The final window
    spans the twelve month rows only."""
    counts = est.groupBy(F.month("dt_inicio").alias("month")).agg(F.count(F.lit(1)).alias("openings"))
    return counts.withColumn("share", share(F.col("openings"), F.sum("openings").over(Window.partitionBy())))


def cohort_survival_by_state(est: DataFrame) -> DataFrame:
    """Share of each year's openings that are still active, per state."""
    g = est.groupBy(state_of().alias("uf"), F.year("dt_inicio").alias("year")).agg(
        F.count(F.lit(1)).alias("opened"),
        F.sum(F.when(F.col("st_cadastral") == F.lit(STATUS_ACTIVE), 1).otherwise(0)).cast("bigint").alias("active"))
    return g.select("uf", F.col("year").cast("int").alias("year"), "opened", "active",
                    share("active", "opened").alias("survival"))


def suspect_dates(est: DataFrame, extract_date: str = EXTRACT_DATE) -> DataFrame:
    """Valid establishments opened after the extract date or with a status
    dated before their opening, one row per distinct key and date pair."""
    extract = F.lit(extract_date).cast("date")
    reason = (F.when(F.col("dt_inicio") > extract, F.lit("opened_after_extract"))
              .when(F.col("dt_st_cadastral") < F.col("dt_inicio"), F.lit("status_before_opening")))
    flagged = est.select("cnpj", "cnpj_ordem", "cnpj_verificador", "dt_inicio", "dt_st_cadastral",
                         reason.alias("reason")).where(F.col("reason").isNotNull())
    return flagged.dropDuplicates()


def in_operation_by_month(latest: DataFrame, last_month: str = EXTRACT_DATE[:7], country: str = "all") -> DataFrame:
    """Establishments and companies in operation at the end of each month, per
    state and, as ``country``, in all of them.

    ``latest`` has one version per establishment.  Each establishment adds one in
    its first month and takes one away in the month in which it no longer
    operates; running totals give the rest, so no row is repeated for the months
    between.  A company's establishments are first cut to the months that
    earlier ones don't cover, so that it counts once.
    """
    def month(c: str) -> F.Column:
        return F.year(c) * 12 + F.month(c) - 1

    end = int(last_month[:4]) * 12 + int(last_month[5:])
    until = F.when(F.col("st_cadastral") == F.lit(STATUS_ACTIVE), F.lit(end)).otherwise(F.least(month("dt_st_cadastral"), F.lit(end)))
    spans = latest.select("cnpj", F.explode(F.array(state_of(), F.lit(country))).alias("uf"), month("dt_inicio").alias("begin"),
                          until.alias("until")).where(F.col("begin") < F.col("until"))
    held = spans.groupBy("uf", "cnpj", "begin", "until").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("uf", "cnpj").orderBy("begin", "until").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("fresh", F.greatest("begin", F.max("until").over(earlier)))
    counted = F.col("fresh") < F.col("until")
    changes = held.select("uf", F.explode(F.array(
        F.struct(F.col("begin").alias("month"), F.col("n").alias("e"), F.lit(0).alias("c")),
        F.struct(F.col("until").alias("month"), (-F.col("n")).alias("e"), F.lit(0).alias("c")),
        F.struct(F.col("fresh").alias("month"), F.lit(0).cast("bigint").alias("e"), F.when(counted, 1).otherwise(0).alias("c")),
        F.struct(F.col("until").alias("month"), F.lit(0).cast("bigint").alias("e"), F.when(counted, -1).otherwise(0).alias("c")),
    )).alias("d")).groupBy("uf", "d.month").agg(F.sum("d.e").alias("e"), F.sum("d.c").alias("c"))
    order = Window.partitionBy("uf").orderBy("month")
    totals = changes.select("uf", "month", F.lead("month").over(order).alias("next"),
                            F.sum("e").over(order).alias("establishments"), F.sum("c").over(order).alias("companies"))
    months = totals.where("establishments > 0 and month < next").withColumn("month", F.explode(F.sequence(F.col("month"), F.col("next") - 1)))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.select(label.alias("ano_mes"), "uf", "establishments", "companies")
