"""Reply threads against a brute-force walk, and approximate aggregates
against exact counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pyspark.sql import functions as F

from engagekit.operators import audits, threads, words
from engagekit.plans import audits as audit_jobs
from engagekit.plans import words as word_jobs
from engagekit.plans.context import Tables


def brute_force(nodes):
    ids = {(p, c) for _, p, c, _ in nodes}
    parent = {(p, c): par for _, p, c, par in nodes}
    out = {}
    for key, p, c, _ in nodes:
        seen, cur, depth = {c}, c, 0
        while True:
            par = parent[(p, cur)]
            if par is None:
                out[key] = (cur, depth, False)
                break
            if (p, par) not in ids:
                out[key] = (cur, depth, True)
                break
            if par in seen:
                out[key] = (None, None, False)
                break
            seen.add(par)
            cur, depth = par, depth + 1
    return out


def test_threads_match_brute_force(spark):
    nodes = [("k1", "tiktok", "1", None), ("k2", "tiktok", "2", "1"), ("k3", "tiktok", "3", "2"),
             ("k4", "tiktok", "4", "3"), ("k5", "tiktok", "5", "99"), ("k6", "tiktok", "6", "5"),
             ("k7", "tiktok", "7", "8"), ("k8", "tiktok", "8", "7"), ("k9", "tiktok", "9", "7"),
             ("k10", "instagram", "1", "2"), ("k11", "instagram", "2", None), ("k12", "tiktok", "12", "12")]
    nodes += [(f"c{i}", "instagram", f"c{i}", f"c{i - 1}" if i else None) for i in range(40)]
    df = spark.createDataFrame(nodes, "comment_key string, platform string, native_comment_id string, parent_id string")
    got = {r.comment_key: (r.root_comment_id, r.depth, r.orphan) for r in threads.resolve_threads(df).collect()}
    assert got == brute_force(nodes)


def test_only_replies_are_followed_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(threads, "ROWS_PER_TASK", 500)
    nodes = spark.range(4000).select(
        F.concat(F.lit("k"), "id").alias("comment_key"), F.lit("tiktok").alias("platform"),
        F.col("id").cast("string").alias("native_comment_id"),
        F.when((F.col("id") > 0) & (F.col("id") < 20), (F.col("id") - 1).cast("string")).alias("parent_id"))
    stored, store = [], type(nodes).checkpoint
    monkeypatch.setattr(type(nodes), "checkpoint", lambda df, *a: stored.append(store(df, *a)) or stored[-1])
    resolved = threads.resolve_threads(nodes)
    assert {r.comment_key: r.depth for r in resolved.collect()} == {f"k{i}": i if i < 20 else 0 for i in range(4000)}
    assert [df.count() for df in stored] == [19] * len(stored)
    assert stored[0].rdd.getNumPartitions() == 4000 // 500 + 1


def test_depth_summary_counts_every_comment_once(spark, small):
    from engagekit.plans.context import Tables
    t = Tables(spark, small)
    nodes = threads.thread_nodes(t.tt_comments, t.ig_comments)
    resolved = {r.comment_key: r for r in threads.resolve_threads(nodes).collect()}
    post_of = {r.comment_key: r.post_key for r in nodes.collect()}
    expected = Counter((post_of[k], r.depth) for k, r in resolved.items())
    orphans = Counter((post_of[k], r.depth) for k, r in resolved.items() if r.orphan)
    got = threads.reply_depth_summary(threads.resolve_threads(nodes), nodes).collect()
    assert {(r.post_key, r.depth): r.comments for r in got} == dict(expected)
    assert {(r.post_key, r.depth): r.orphan_comments for r in got if r.orphan_comments} == dict(orphans)


def test_reply_threads_job_on_real_rows(spark, small):
    rows = audit_jobs.reply_threads(spark, small).collect()
    assert len(rows) == len({r.comment_key for r in rows})
    assert all(r.depth is None or r.depth >= 0 for r in rows)


def test_approx_distinct_commenters_within_bound(spark, medium):
    comments = Tables(spark, medium).comments
    exact = dict(comments.groupBy("post_key").agg(F.count_distinct("commenter_id").alias("n")).collect())
    for r in audits.approx_distinct_commenters(comments).collect():
        assert abs(r.est_commenters - exact.get(r.post_key, 0)) <= max(0.05 * exact.get(r.post_key, 0), 1)


def test_approx_distinct_commenters_holds_one_sketch_at_a_time(spark):
    rows = [("viral", str(i % 3000)) for i in range(9000)] + [(f"p{i}", str(i)) for i in range(50)] + [("unknown", None)]
    comments = spark.createDataFrame(rows, "post_key string, commenter_id string")
    found = audits.approx_distinct_commenters(comments)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    expected = comments.groupBy("post_key").agg(
        F.approx_count_distinct("commenter_id", 0.01).cast("double"), F.count(F.lit(1)))
    assert sorted(found.collect()) == sorted(expected.collect())


def test_approx_top_words_within_bound(spark, medium):
    t = Tables(spark, medium)
    from engagekit.functions.text import with_word_tokens
    from engagekit.operators.scoring import comment_versions
    tokens = with_word_tokens(comment_versions(t.bronze).select("comment_text"), "comment_text", t.stop_words)
    exact = Counter()
    for r in tokens.collect():
        exact.update(r.tokens)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in words.approx_top_words(tokens).collect()}
    assert {w for w, c in exact.items() if c >= 0.002 * n} <= set(got)
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * n
        assert exact[w] >= 0.001 * n


def test_rate_quantiles_rank_within_bound(spark, medium):
    from engagekit.operators import reports
    rates = reports.post_engagement_rates(Tables(spark, medium).feed)
    values = {}
    for r in rates.collect():
        values.setdefault(r.platform, []).append(r.engagement_rate)
    for r in audits.approx_rate_quantiles(rates).collect():
        vals = values[r.platform]
        n = len(vals)
        assert r.posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in vals if x <= v)
            assert (q - 0.01) * n <= rank <= (q + 0.01) * n + 1


def test_late_arrival_median_is_exact(spark, small):
    from engagekit.operators.scoring import comment_versions
    bronze = Tables(spark, small).bronze
    firsts = comment_versions(audits.first_comment_deliveries(bronze)).collect()
    groups = {}
    for r in firsts:
        if r.created_at is None:
            groups.setdefault((r.platform, "unknown"), []).append(None)
            continue
        d = (r.ingested_at - r.created_at).total_seconds()
        band = ("future" if d < 0 else "under_1d" if d < 86400 else "1d_7d" if d < 7 * 86400
                else "7d_30d" if d < 30 * 86400 else "over_30d")
        groups.setdefault((r.platform, band), []).append(d)
    got = {(r.platform, r.band): (r.comments, r.median_delay_hours)
           for r in audits.late_arrival_report(bronze).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        n, median = got[key]
        assert n == len(delays)
        if key[1] == "unknown":
            assert median is None
        else:
            k = math.ceil(len(delays) / 2)
            assert median == pytest.approx(sorted(delays)[k - 1] / 3600)


def test_top_words_consistent_with_frequencies(spark, small):
    freq = {r.word: r["count"] for r in word_jobs.word_frequencies(spark, small).collect()}
    top = word_jobs.top_words(spark, small).collect()
    expected = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.word, r["count"]) for r in top] == expected
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
