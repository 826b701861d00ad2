"""Crawler-rule coverage of flagged views, checked against a pandas count of the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pvlens.operators import enrich
from pvlens.plans import reports
from pvlens.plans.inputs import agent_rules, segment_of


def _flagged_rows(spark, tables_dir):
    views = reports.deduped_views(
        spark, tables_dir, ["vst_user_agent", "vst_cookie", "is_abnormal", "abnormal_rule", "business"]
    )
    flagged = views.filter(F.col("is_abnormal") == 1.0)
    rows = enrich.enrich_crawler_flag(flagged, agent_rules(spark, tables_dir))
    return rows.withColumn("segment", segment_of(F.col("business"))).select(
        "abnormal_rule", "segment", "vst_user_agent", "vst_cookie", "is_crawler"
    ).toPandas()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_coverage_matches_pandas(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    pdf = _flagged_rows(spark, tables_dir)
    has_agent = pdf["vst_user_agent"].notna() & (pdf["vst_user_agent"] != "")
    pdf["uncovered"] = has_agent & (pdf["is_crawler"] == 0)
    want = {}
    for (rule, seg), g in pdf.groupby(["abnormal_rule", "segment"], dropna=False):
        rule = None if rule != rule else rule
        want[(rule, seg)] = (
            len(g),
            int((g["is_crawler"] == 1).sum()),
            int((~has_agent[g.index]).sum()),
            int(g["uncovered"].sum()),
            g.loc[g["uncovered"], "vst_user_agent"].nunique(),
        )
    got = {
        (r.abnormal_rule, r.segment): (r.n_flagged, r.n_crawler, r.n_no_agent, r.n_uncovered, r.n_uncovered_agents)
        for r in reports.crawler_rule_coverage(spark, tables_dir).collect()
    }
    assert got == want
    for n_flagged, n_crawler, n_no_agent, n_uncovered, _ in got.values():
        assert n_crawler + n_no_agent + n_uncovered <= n_flagged


def test_top_uncovered_agents_match_pandas(spark, odd_dir):
    pdf = _flagged_rows(spark, odd_dir)
    has_agent = pdf["vst_user_agent"].notna() & (pdf["vst_user_agent"] != "")
    pdf = pdf[has_agent & (pdf["is_crawler"] == 0)]
    k = 3
    want = []
    for seg, g in pdf.groupby("segment"):
        per = g.groupby("vst_user_agent").agg(n_flagged=("vst_cookie", "size"), n_cookies=("vst_cookie", "nunique"))
        per = per.reset_index().sort_values(["n_flagged", "vst_user_agent"], ascending=[False, True]).head(k)
        for rank, r in enumerate(per.itertuples(), start=1):
            want.append((seg, rank, r.vst_user_agent, r.n_flagged, r.n_cookies))
    got = [
        (r.segment, r.rank, r.vst_user_agent, r.n_flagged, r.n_cookies)
        for r in reports.top_uncovered_flagged_agents(spark, odd_dir, k=k).collect()
    ]
    assert sorted(got) == sorted(want)
