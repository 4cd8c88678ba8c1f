"""Every panel of the dashboard page equals its own job."""

from __future__ import annotations

import pytest

from engagekit.plans import reports, words
from engagekit.plans.dashboard import PANEL_KEYS, as_measures, dashboard_page


@pytest.fixture(scope="module")
def page(spark, small):
    return dashboard_page(spark, small).collect()


def rounded(rows):
    return sorted((r.item, r.measure, r.number if r.number is None else round(r.number, 6), r.text or "") for r in rows)


def test_all_time_panels_equal_their_jobs(spark, small, page):
    # The feed's posts all have a username here, so the widest preset keeps every one.
    jobs = {name: getattr(reports, name, None) or getattr(words, name) for name in PANEL_KEYS}
    for name, keys in PANEL_KEYS.items():
        extra = {"metric": "like_count"} if name in ("metric_trend", "platform_split") else {}
        expected = as_measures(jobs[name](spark, small, **extra), keys).collect()
        found = [r for r in page if r.preset == "All Time" and r.panel == name]
        assert expected and str(rounded(found)) == str(rounded(expected)), name


def test_presets_keep_the_posts_of_their_filter(spark, small, page):
    for preset, job in (("Year to Date", reports.filter_posts_year_to_date), ("Last 30 Days", reports.filter_posts_last_30_days)):
        points = {r.item for r in page if r.preset == preset and r.panel == "engagement_points"}
        assert points == {r.post_key for r in job(spark, small).collect()}
        count = [r.number for r in page if (r.preset, r.panel, r.measure) == (preset, "kpis", "post_count")]
        assert count == [len(points)]


def test_keys_are_unique(page):
    assert len({(r.preset, r.panel, r.item, r.measure) for r in page}) == len(page)
