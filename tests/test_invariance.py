"""Results do not depend on ANSI mode or the number of shuffle partitions."""

from __future__ import annotations

import pytest

from cadastra import jobs

JOBS = ["refresh_silver_establishments", "refresh_silver_companies", "refresh_silver_partners",
        "count_by_status", "count_by_activity", "company_rejection_counts", "check_digit_errors",
        "latest_establishment_version", "upsert_establishment_updates", "status_history",
        "similar_company_names", "municipality_rank_in_state", "lifetime_of_closed_by_activity"]

SETTINGS = [{"spark.sql.ansi.enabled": "true", "spark.sql.shuffle.partitions": "3"},
            {"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "11"}]


def _rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_under_other_settings(spark, data_dir, name):
    root = f"{data_dir}/odd"
    saved = {k: spark.conf.get(k) for k in SETTINGS[0]}
    results = []
    try:
        for conf in SETTINGS:
            for k, v in conf.items():
                spark.conf.set(k, v)
            results.append(_rows(getattr(jobs, name)(spark, root)))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]


JOIN_JOBS = ["count_by_municipality", "openings_by_month", "count_by_activity", "top_activities_by_state",
             "status_reason_distribution", "largest_chains", "corporate_holders", "orphan_municipality_codes",
             "company_footprint", "status_changes"]


@pytest.mark.parametrize("name", JOIN_JOBS)
def test_same_rows_without_broadcast_joins(spark, data_dir, name):
    from plan_text import plan_text
    root = f"{data_dir}/sf0.001"
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        with_broadcast = _rows(getattr(jobs, name)(spark, root))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df = getattr(jobs, name)(spark, root)
        assert "BroadcastHashJoin" not in plan_text(df)
        without = _rows(df)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert with_broadcast == without
