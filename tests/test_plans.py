"""Plan shape: no Python evaluation, no nested-loop or cartesian joins, filters pushed to the scan."""

from __future__ import annotations

import pytest

from tradelens.plans import recommending, reports
from tradelens.plans.modeling import ORDER_FACTS, ModelingData

JOBS = [
    reports.dashboard_monthly_revenue, reports.master_orders, reports.customer_summary, reports.revenue_trend,
    reports.delivery_by_state, reports.state_flow, reports.seller_summary, reports.new_vs_returning,
    reports.purchase_history, reports.correlation_matrix, recommending.recommend_from_history,
    recommending.bought_together,
]
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_nested_loops(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in BANNED:
        assert node not in plan, node


def test_dashboard_pushes_date_filter_to_scan(spark, sf0001):
    plan = plan_of(reports.dashboard_monthly_revenue(spark, sf0001))
    assert "PushedFilters: [GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_per_person_top_k_limits_before_shuffle(spark, sf0001):
    plan = plan_of(reports.purchase_history(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_facts_for_models_shuffle_little(spark, sf0001):
    d = ModelingData(spark, sf0001)
    plan = plan_of(d.master.select(*ORDER_FACTS))
    assert "review_score" in plan and "review_comment" not in plan
    # Lines are shuffled by order once, and so are payments.
    assert plan_of(d.payment_rollup).count("Exchange hashpartitioning") == 1
    assert "order_item_id#" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_history_is_scored_only_for_people_without_a_factor(spark, sf0001, monkeypatch):
    scored = []

    def history(interactions, baskets, n):
        scored.append(interactions)
        return spark.createDataFrame([], "customer_unique_id string, rank int, product_id string, score long")

    monkeypatch.setattr(recommending.recommend, "recommend_from_history", history)
    recommending.recommend_for_users(spark, sf0001)
    d = ModelingData(spark, sf0001)
    people = {r[0] for r in scored[0].select("customer_unique_id").distinct().collect()}
    trained = {r[0] for r in d.indexed.where("split = 'train'").select("customer_unique_id").distinct().collect()}
    every = {r[0] for r in d.interactions.select("customer_unique_id").distinct().collect()}
    assert people and people == every - trained
