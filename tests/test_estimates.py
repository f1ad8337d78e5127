"""HyperLogLog estimates stay within their stated tolerance of the exact counts."""

from tests import support as S
from vitrine.plans import events


def within(estimate, exact, rel, small=None):
    if small is not None and exact < 40:
        return abs(estimate - exact) <= small
    return abs(estimate - exact) <= rel * exact


def test_daily_estimates(spark):
    folder = S.data_dir("sf0.01")
    _, rows = S.run_sql(
        folder,
        "SELECT dt, count(DISTINCT NULLIF(trim(anonymized_user_id, ' '), '')) AS users, "
        "count(DISTINCT NULLIF(trim(anonymized_anonymous_id, ' '), '')) AS visitors, "
        "count(DISTINCT anonymized_session_id) AS sessions FROM interactions GROUP BY dt",
    )
    exact = {r[0]: r[1:] for r in rows}
    estimates = {r["dt"]: (r["users"], r["visitors"], r["sessions"]) for r in events.approx_daily_distinct_counts(spark, folder).collect()}
    assert estimates.keys() == exact.keys()
    for day, truth in exact.items():
        for est, ex in zip(estimates[day], truth):
            assert within(est, ex, 0.05, small=2), (day, est, ex)


def test_session_estimates(spark):
    folder = S.data_dir("sf0.01")
    exact = events.session_stats(spark, folder).first()
    estimate = events.approx_session_stats(spark, folder).first()
    assert within(estimate["sessions"], exact["sessions"], 0.03)
    assert within(estimate["users"], exact["users"], 0.03)
    assert within(estimate["sessions_per_user"], exact["sessions_per_user"], 0.06)
