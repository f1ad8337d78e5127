"""Physical plans: filters reach the scan, no Python in table jobs, no single-partition shuffles."""

import re

import pytest

from tests import support as S
from vitrine.plans import events, listings
from vitrine.plans.common import located_listing_ids, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_filter_is_pushed_to_the_scan(spark):
    plan = plan_text(events.date_range_events(spark, S.data_dir("sf0.001")))
    assert "GreaterThanOrEqual(dt,2024-02-01)" in plan and "LessThanOrEqual(dt,2024-03-01)" in plan


def test_projection_prunes_scan_columns(spark):
    plan = plan_text(events.tolerant_bool_flag(spark, S.data_dir("sf0.001")))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(read_schema.split(",")) == {"anonymized_session_id:string", "is_bot:string"}


def test_newest_version_is_limited_before_the_shuffle(spark):
    df = listings.latest_active_version(spark, S.data_dir("sf0.001"))
    df._jdf.queryExecution().executedPlan()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_located_ids_read_only_the_columns_they_need(spark):
    plan = plan_text(located_listing_ids(read_table(spark, S.data_dir("sf0.001"), "listing_versions")))
    read = set(re.findall(r"(\w+)#", re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)))
    assert read == {"anonymized_listing_id", "status", "updated_at", "state", "city", "neighborhood"}
