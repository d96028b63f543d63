"""The hazard model beats a constant closure rate on spans kept back from training."""

from __future__ import annotations

from cadastra.plans import survival
from cadastra.plans.registry import RawTables


def test_hazard_model_learns_from_activity_place_and_age(spark, sf01):
    spans = survival.life_spans(RawTables(spark, sf01).establishment_lives())
    model = survival.train_hazard_model(spans)
    assert model.log_loss < 0.99 * model.constant_log_loss
    scored = survival.closure_within_a_year(model, spans)
    assert scored.count() == spans.where("not closed").count()
    assert scored.where("closure_probability <= 0 or closure_probability >= 1").count() == 0


def test_yearly_hazards_count_full_years(spark):
    # Made-up spans: closed in its first year, open for two and a half years, closed in its third.
    rows = [("1", "1", "1", "4711302", "SP", 100, True), ("2", "1", "1", "4711302", "SP", 900, False),
            ("3", "1", "1", "4799999", "SP", 800, True)]
    spans = spark.createDataFrame(rows, "cnpj string, cnpj_ordem string, cnpj_verificador string, activity string, state string, days int, closed boolean")
    got = {r["age"]: (r["at_risk"], r["closed"]) for r in survival.yearly_hazards(spans).collect()}
    assert got == {0: (3, 1), 1: (2, 0), 2: (1, 1)}
