"""Reports on economic activities: main and secondary activity codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import code_list, days_between
from cadastra.operators.aggregates import join_lookup
from cadastra.tables import STATUS_ACTIVE, STATUS_CLOSED


def _secondary_codes(est: DataFrame) -> DataFrame:
    """One row per (establishment row, distinct secondary code)."""
    return est.select("cod_cnaes", F.explode(code_list("cod_cnaes2")).alias("secondary"))


def secondary_activity_counts(est: DataFrame, activities: DataFrame) -> DataFrame:
    """Valid establishments listing each secondary activity, with its folded
    description (NULL for codes missing from the lookup)."""
    counts = _secondary_codes(est).groupBy(F.col("secondary").alias("cod_cnaes")).agg(
        F.count(F.lit(1)).alias("establishments"))
    named = join_lookup(counts, activities.select("cod_cnaes", "descricao"), "cod_cnaes", "left")
    return named.select("cod_cnaes", "descricao", "establishments")


def activity_pairs(est: DataFrame) -> DataFrame:
    """How often each main activity is combined with each other secondary one."""
    pairs = _secondary_codes(est).where(F.col("secondary") != F.col("cod_cnaes"))
    return pairs.groupBy(F.col("cod_cnaes").alias("main_cnaes"),
                         F.col("secondary").alias("secondary_cnaes")).agg(
        F.count(F.lit(1)).alias("establishments"))


def active_companies_by_activity(est: DataFrame, activities: DataFrame) -> DataFrame:
    """Distinct companies and rows with an active establishment per main activity."""
    counts = est.where(F.col("st_cadastral") == F.lit(STATUS_ACTIVE)).groupBy("cod_cnaes").agg(
        F.count_distinct("cnpj").alias("companies"), F.count(F.lit(1)).alias("establishments"))
    named = join_lookup(counts, activities.select("cod_cnaes", "descricao"), "cod_cnaes", "left")
    return named.select("cod_cnaes", "descricao", "companies", "establishments")


def openings_by_activity_year(est: DataFrame) -> DataFrame:
    """Openings per main activity and year, ranked within the year (ties share)."""
    counts = est.groupBy("cod_cnaes", F.year("dt_inicio").alias("year")).agg(
        F.count(F.lit(1)).alias("openings"))
    w = Window.partitionBy("year").orderBy(F.col("openings").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def lifetime_of_closed_by_activity(est: DataFrame) -> DataFrame:
    """Exact lifetime statistics, in days from opening to closure, of closed
    establishments per main activity.  ``percentile`` is exact and keeps one
    counter per distinct lifetime, which is bounded by the calendar."""
    closed = est.where((F.col("st_cadastral") == F.lit(STATUS_CLOSED))
                       & (F.col("dt_st_cadastral") >= F.col("dt_inicio")))
    life = closed.select("cod_cnaes", days_between("dt_st_cadastral", "dt_inicio").alias("days"))
    return life.groupBy("cod_cnaes").agg(
        F.count(F.lit(1)).alias("closed"),
        F.percentile("days", 0.5).alias("median_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"))
