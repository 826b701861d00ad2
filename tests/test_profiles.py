"""Visitor profiles kept up to date in steps against one computation over all messages."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from pvlens.operators.parse import drop_unparsed, parse_messages
from pvlens.plans import profiles
from pvlens.sources.tables import read_messages


def _lines(spark, tables_dir, name):
    return drop_unparsed(parse_messages(read_messages(spark, tables_dir, name)))


def _expected(frame):
    """Plain rules over all lines of both segments, in delivery order."""
    seen, cookies = set(), {}
    for r in sorted(frame, key=lambda r: (r.timestamp, r.partition, r.offset)):
        key = r.page_pv_id if r.page_pv_id is not None else (r.partition, r.offset)
        if key in seen:
            continue
        seen.add(key)
        if r.vst_cookie is not None and r.log_time is not None:
            cookies.setdefault(r.vst_cookie, []).append(r)
    return sorted(
        (c, min(r.log_time for r in v), max(r.log_time for r in v), len(v), sum(r.is_abnormal == 1.0 for r in v), len({r.log_time // 86400 for r in v}),
         len({r.vst_user_id for r in v} - {None}), max(r.segment for r in v))
        for c, v in cookies.items()
    )


def _found(table):
    seconds = table.withColumns({c: F.unix_timestamp(c) for c in ("first_seen", "last_seen")})
    return sorted(map(tuple, seconds.collect()))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_two_updates_equal_one_computation_and_reruns_change_nothing(spark, small_dir, odd_dir, scratch, which):
    tables_dir = small_dir if which == "small" else odd_dir
    names = ["pv_messages", "pv_messages_next"]
    both = [_lines(spark, tables_dir, n).select(*profiles.VIEW_COLUMNS, F.lit(i).alias("segment")) for i, n in enumerate(names, 1)]
    want = _expected(both[0].union(both[1]).collect())
    assert _found(profiles.maintain_cookie_profiles(spark, tables_dir, scratch)) == want
    profiles.update_profiles(_lines(spark, tables_dir, names[1]), scratch, 2)
    assert _found(profiles.read_profiles(spark, scratch, 2)) == want
    assert _found(profiles.read_profiles(spark, scratch, 1)) == _expected(both[0].collect())
