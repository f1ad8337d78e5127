"""Active-user reports from stored summaries, on made-up events."""

import datetime as dt
import glob
import os

from vitrine.plans import activity
from vitrine.session import run_folder

DAY = dt.date(2024, 1, 1)  # a Monday


def keyed(spark, rows):
    return spark.createDataFrame([(DAY + dt.timedelta(d) if d is not None else None, u) for d, u in rows], "dt date, user_id long")


def test_retention_and_weeks_extended_by_new_days(spark):
    path = run_folder(spark, "weeks")
    first = [(0, 1), (6, 1), (6, 2), (7, 1), (9, 3), (None, 9)]
    activity.update_active_weeks(keyed(spark, first), path)
    report = lambda: {(str(r.cohort_week), str(r.week)): (r.users, r.retention) for r in activity.retention(spark.read.parquet(path)).collect()}
    assert report() == {("2024-01-01", "2024-01-01"): (2, 1.0), ("2024-01-01", "2024-01-08"): (1, 0.5), ("2024-01-08", "2024-01-08"): (1, 1.0)}
    old = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/week=2024-01-01/*.parquet")}
    activity.update_active_weeks(keyed(spark, [*first, (13, 2), (14, 3)]), path, [DAY + dt.timedelta(13), DAY + dt.timedelta(14)])
    assert {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/week=2024-01-01/*.parquet")} == old
    assert report()["2024-01-01", "2024-01-08"] == (2, 1.0) and report()["2024-01-08", "2024-01-15"] == (1, 1.0)


def test_trailing_users_from_daily_sketches(spark):
    seen = [(0, "a", "v"), (0, " a", "v"), (3, "b", None), (6, None, "w"), (7, " ", "x"), (29, "c", "v"), (30, "c", "y")]
    rows = [((DAY + dt.timedelta(d)).isoformat(), u, v) for d, u, v in seen] + [("soon", "z", "z")]
    events = spark.createDataFrame(rows, "dt string, anonymized_user_id string, anonymized_anonymous_id string")
    path = run_folder(spark, "sketches")
    activity.update_daily_visitors(events, path)
    stored = spark.read.parquet(path)
    got = {(r.dt - DAY).days: (r.users_7d, r.users_30d, r.visitors_30d) for r in activity.trailing(stored).collect()}
    assert got == {0: (1, 1, 1), 3: (2, 2, 1), 6: (2, 2, 2), 7: (1, 2, 3), 29: (1, 3, 3), 30: (1, 2, 4)}
    assert tuple(activity.distinct_in_range(stored, "2024-01-04", "2024-01-31").first()) == (2, 4)
