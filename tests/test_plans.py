"""Physical-plan checks: one pruned scan of the log per report, no Python evaluation, few exchanges."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bidscope.operators import funnel, rates, tags, users
from bidscope.sources import dictionaries


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def log_scans(plan: str) -> list[str]:
    """ReadSchema of every scan of the log table, from the formatted plan's node sections."""
    schemas = []
    for section in re.split(r"\n\s*\n", plan):
        if re.match(r"\(\d+\) Scan parquet", section.strip()) and "ad_log.parquet" in section:
            found = re.search(r"ReadSchema: (.*)", section)
            schemas.append(found.group(1) if found else "")
    return schemas


def node_count(plan: str, name: str) -> int:
    """Number of plan nodes named ``name`` (each node has one numbered section)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_log.parquet")
    apps = dictionaries.load_app_dictionary(spark.read.parquet(f"{sf001}/app_catalog_lines.parquet"))
    stops = dictionaries.load_stop_words(spark.read.parquet(f"{sf001}/stop_word_lines.parquet"))
    return log, apps, stops


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_flagship_plan(tables):
    log, _, _ = tables
    plan = plan_text(funnel.funnel_by_region(log))
    scans = log_scans(plan)
    assert len(scans) == 1
    assert "title" not in scans[0] and "keywords" not in scans[0] and "provincename" in scans[0]
    assert node_count(plan, "Exchange") == 1
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("build", [
    lambda log: rates.rate_report(log, "ispname"),
    lambda log: rates.rate_by_city(log),
    lambda log: rates.rate_region_ranked(log),
    lambda log: funnel.funnel_by_hour(log),
    lambda log: users.user_tag_counts(log),
])
def test_reports_scan_log_once(tables, build):
    log, _, _ = tables
    plan = plan_text(build(log))
    assert len(log_scans(plan)) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_record_tags_single_scan_with_broadcast_side_tables(tables):
    log, apps, stops = tables
    plan = plan_text(tags.record_tags(log, apps, stops))
    assert len(log_scans(plan)) == 1
    assert node_count(plan, "BroadcastHashJoin") == 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_rate_filter_reaches_scan(tables):
    log, _, _ = tables
    plan = plan_text(rates.rate_report(log, "ispname"))
    assert "PushedFilters: [IsNotNull(ispname)]" in plan


def test_user_keywords_limits_tokens_before_they_meet_by_user(tables):
    log, _, _ = tables
    plan = plan_text(users.user_keywords(log))
    assert len(log_scans(plan)) == 1
    assert node_count(plan, "Exchange") == 3
    assert node_count(plan, "WindowGroupLimit") == 2
