"""The closure-risk model on held-out rows.

In the shared tables closure is independent of activity, place and age, so
the model can only match the constant closure rate there; a made-up table
where closure depends on the state checks that the pipeline learns a real
signal when one exists.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cadastra.plans import model, silver
from cadastra.plans.registry import RawTables
from cadastra.tables import ESTABLISHMENT_COLUMNS


def test_closure_model_is_calibrated_on_the_registry(spark, sf01):
    # Some rows don't say whether they are a head office.
    est = RawTables(spark, sf01).valid_establishments().withColumn(
        "identificador_mtz_fil", F.expr("nullif(identificador_mtz_fil, '2')"))
    trained = model.train_closure_model(est)
    assert trained.test_rows > 500
    assert abs(trained.test_mean_probability - trained.test_closure_rate) < 0.03
    assert trained.test_log_loss < trained.baseline_log_loss + 0.01
    scored = model.score_active(trained.model, est)
    assert scored.count() == est.where("st_cadastral = 2").count()
    lo, hi = scored.selectExpr("min(closure_probability)", "max(closure_probability)").first()
    assert 0.0 <= lo <= hi <= 1.0


def test_closure_model_learns_a_real_signal(spark):
    # Made-up establishments for the test: in RJ 90% are closed, in SP 10%.
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        uf = "RJ" if i % 2 else "SP"
        closed = rnd.random() < (0.9 if uf == "RJ" else 0.1)
        values = {c: None for c in ESTABLISHMENT_COLUMNS}
        values.update(cnpj="%08d" % i, cnpj_ordem="0001", cnpj_verificador="00", identificador_mtz_fil="1",
                      st_cadastral="08" if closed else "02", dt_st_cadastral="20240101",
                      dt_inicio="%04d0101" % (1990 + i % 30), cod_cnaes="4711302", uf=uf, cod_municipio="7107")
        rows.append(tuple(values[c] for c in ESTABLISHMENT_COLUMNS))
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS))
    trained = model.train_closure_model(silver.clean_establishments(raw))
    assert trained.test_auc > 0.8
    assert trained.test_log_loss < trained.baseline_log_loss - 0.1
