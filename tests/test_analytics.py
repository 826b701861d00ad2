"""Sessions, bursts, chains and components against plain-Python versions of their rules."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pvlens.plans import analytics, reports, staging


def _views(spark, tables_dir, columns):
    return reports.deduped_views(spark, tables_dir, columns).toPandas()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sessions_match_brute_force(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    views = _views(spark, tables_dir, ["vst_cookie", "log_time", "page_url"])
    views = views[views.vst_cookie.notna() & views.log_time.notna()]
    want = set()
    for cookie, group in views.groupby("vst_cookie"):
        rows = sorted(zip(group.log_time.astype(int), group.page_url))
        sessions, current = [], [rows[0]]
        for prev, row in zip(rows, rows[1:]):
            if row[0] - prev[0] > 1800:
                sessions.append(current)
                current = []
            current.append(row)
        sessions.append(current)
        for s in sessions:
            pages = {p for _, p in s if p is not None}
            want.add((cookie, s[0][0], s[-1][0], len(s), len(pages), s[-1][0] - s[0][0]))
    got = {
        (r.vst_cookie, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n_views, r.n_pages,
         r.duration_s)
        for r in analytics.cookie_sessions(spark, tables_dir).collect()
    }
    assert got == want


def test_burst_windows_match_brute_force(spark, small_dir):
    views = _views(spark, small_dir, ["vst_cookie", "log_time"])
    views = views[views.vst_cookie.notna() & views.log_time.notna()]
    counts = defaultdict(int)
    for cookie, t in zip(views.vst_cookie, views.log_time.astype(int)):
        minute = t // 60 * 60
        for back in range(0, 300, 60):
            counts[(cookie, minute - back)] += 1
    want = {(c, s, n) for (c, s), n in counts.items() if n >= 2}
    got = {
        (r.vst_cookie, int(r.window_start.timestamp()), r.n_views)
        for r in analytics.cookie_burst_windows(spark, small_dir, threshold=2).collect()
    }
    assert got == want
    fewer = analytics.cookie_burst_windows(spark, small_dir, threshold=3).count()
    assert fewer <= len(got)


def _chain_brute_force(pairs):
    parent = {v: r for v, r in pairs}
    out = {}
    for v in parent:
        seen, node, depth = {v}, v, 0
        while parent.get(node) is not None and parent[node] in parent:
            node = parent[node]
            depth += 1
            if node in seen:
                node, depth = None, None
                break
            seen.add(node)
        out[v] = (node, depth)
    return out


def test_chain_roots_match_brute_force(spark, odd_dir):
    views = _views(spark, odd_dir, ["refer_pv_id"])
    views = views[views.page_pv_id.notna()]
    want = _chain_brute_force(list(zip(views.page_pv_id, views.refer_pv_id.where(views.refer_pv_id.notna(), None))))
    got = {r.page_pv_id: (r.root_pv_id, r.depth) for r in analytics.refer_chain_roots(spark, odd_dir).collect()}
    assert got == want


def test_chain_roots_handle_cycles_and_long_chains(spark):
    # Made-up ids: a chain of 40 views, a two-view cycle with a tail, and a self-reference.
    rows = [(f"c{i}", f"c{i - 1}" if i else None) for i in range(40)]
    rows += [("x1", "x2"), ("x2", "x1"), ("x3", "x2"), ("s", "s"), ("lost", "nowhere")]
    from pvlens.operators.graphs import chain_roots

    got = {r.page_pv_id: (r.root_pv_id, r.depth)
           for r in chain_roots(spark.createDataFrame(rows, "page_pv_id STRING, refer_pv_id STRING")).collect()}
    assert got == _chain_brute_force(rows)
    assert got["c39"] == ("c0", 39) and got["x3"] == (None, None) and got["lost"] == ("lost", 0)


def test_components_match_union_find(spark, odd_dir):
    lines = staging.drop_unparsed_lines(spark, odd_dir).select("vst_cookie", "vst_user_id").toPandas()
    lines = lines[lines.vst_cookie.notna() & lines.vst_user_id.notna()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in zip(lines.vst_cookie, lines.vst_user_id):
        parent[find(("c", c))] = find(("u", u))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        cookies = sorted(n[1] for n in members if n[0] == "c")
        users = [n for n in members if n[0] == "u"]
        for c in cookies:
            want[c] = (cookies[0], len(cookies), len(users))
    got = {r.vst_cookie: (r.component, r.n_cookies, r.n_users)
           for r in analytics.cookie_user_components(spark, odd_dir).collect()}
    assert got == want


def test_confusion_counts_add_up(spark, small_dir):
    for r in analytics.score_vs_incoming_label(spark, small_dir).collect():
        assert r.tp + r.fp + r.fn + r.tn + r.n_unlabelled == r.n_rows


def test_feature_stats_cover_every_row_and_slot(spark, odd_dir):
    stats = analytics.feature_stats_by_segment(spark, odd_dir)
    n_lines = staging.drop_unparsed_lines(spark, odd_dir).count()
    assert stats.agg(F.sum("n_rows")).collect()[0][0] == 8 * n_lines
    drift = analytics.feature_sentinel_drift(spark, odd_dir)
    assert drift.filter(F.col("n_sentinel") > F.col("n_rows")).count() == 0


def test_views_at_one_second_stay_together(spark):
    """The rows are made up for the test: one second holds far more views than the others."""
    from pvlens.plans.analytics import _session_views

    times = [100] + [5000] * 400 + [5600, 9000]
    views = spark.createDataFrame([("c", t) for t in times], "vst_cookie string, log_time long").repartition(7)
    got = _session_views(views, 1800, []).groupBy("_session").count().collect()
    assert sorted(map(tuple, got)) == [(100, 1), (5000, 401), (9000, 1)]


def test_session_lengths_match_brute_force(spark, small_dir):
    import math

    from pvlens.operators.parse import drop_unparsed, parse_messages
    from pvlens.plans.inputs import page_views
    from pvlens.sources.tables import read_messages

    rows = read_messages(spark, small_dir).unionByName(read_messages(spark, small_dir, "pv_messages_next"))
    views = page_views(drop_unparsed(parse_messages(rows)), ["vst_cookie", "log_time", "is_abnormal", "business"]).toPandas()
    views = views[views.vst_cookie.notna() & views.log_time.notna()].sort_values("log_time")
    groups: dict = {}
    for _, mine in views.groupby("vst_cookie"):
        session = (mine.log_time.diff() > 1800).cumsum()
        for _, part in mine.groupby(session):
            names = part.business.fillna("").str.strip(" ").str.lower().replace("", "unknown").value_counts()
            segment = min(names[names == names.max()].index)
            groups.setdefault((segment, bool((part.is_abnormal == 1.0).any())), []).append((len(part), int(part.log_time.iloc[-1] - part.log_time.iloc[0])))

    def quantile(values, q):
        return sorted(values)[math.ceil(len(values) * q / 100) - 1] if values else None

    want = {}
    for key, sessions in groups.items():
        long = [s for s in sessions if s[0] > 1]
        durations, counts = [s[1] for s in long], [s[0] for s in long]
        want[key] = (len(sessions), len(sessions) - len(long), *(quantile(durations, q) for q in (50, 90, 99, 100)), *(quantile(counts, q) for q in (50, 90, 99, 100)))
    got = analytics.session_length_by_segment(spark, small_dir)
    assert got.columns[2:] == ["n_sessions", "n_single", "dur_p50", "dur_p90", "dur_p99", "dur_max", "views_p50", "views_p90", "views_p99", "views_max"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want


def test_wide_record_has_a_row_for_each_parsed_line(spark, small_dir):
    from pvlens.plans import detail, staging

    wide = detail.project_wide_detail(spark, small_dir)
    assert len(wide.columns) == 69 and wide.count() == staging.drop_unparsed_lines(spark, small_dir).count()


def test_retention_matches_brute_force(spark, small_dir):
    views = analytics._timed_views_of_both(spark, small_dir, []).toPandas()
    seen: dict = {}
    for cookie, second in zip(views.vst_cookie, views.log_time.astype(int)):
        seen.setdefault(cookie, set()).add(second // 86_400)
    want: dict = {}
    for days in seen.values():
        for day in days:
            want[min(days), day - min(days)] = want.get((min(days), day - min(days)), 0) + 1
    epoch = __import__("datetime").date(1970, 1, 1)
    got = {((r.cohort_day - epoch).days, r.days_later): (r.n_cohort, r.n_returned) for r in analytics.visitor_retention(spark, small_dir).collect()}
    assert got == {(c, d): (want[c, 0], n) for (c, d), n in want.items()}
