"""Quarantined messages repaired and published late, against a plain-Python version of the rules."""

from __future__ import annotations

import json
import os

import pytest

from pvlens.plans.repairs import replay_quarantined_lines
from pvlens.schemas import FIELD_SEPARATOR, RAW_FIELD_NAMES
from pvlens.sources.tables import read_messages
from pvlens.sources.topics import TopicSink


def _expected(messages):
    unique = {(m.partition, m.offset): m for m in messages}
    split = {at: (m.value or "").split(FIELD_SEPARATOR) for at, m in unique.items()}
    pv_id = RAW_FIELD_NAMES.index("page_pv_id")
    seen = {f[pv_id] for f in split.values() if len(f) == 33}
    found = {}
    for at, message in sorted(unique.items(), key=lambda item: (item[1].timestamp, *item[0])):
        fields = split[at]
        if len(fields) > 33:
            name = fields[pv_id] or None
            found[at] = ("known" if name and name in seen else "published", name, FIELD_SEPARATOR.join(fields[31:-1]))
            seen.add(name)
        elif len(fields) < 33:
            found[at] = ("lost", None, None)
    return found


def _odd_tables_with_models(odd_dir, small_dir, folder):
    """The odd tables beside a model store that has forests for the date."""
    os.mkdir(folder)
    for name in os.listdir(odd_dir):
        if name.endswith(".parquet"):
            os.symlink(f"{small_dir if name.startswith('model_') else odd_dir}/{name}", f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("which", ["small", "odd"])
def test_each_message_is_published_once_or_accounted_for(spark, small_dir, odd_dir, scratch, which):
    tables_dir = small_dir if which == "small" else _odd_tables_with_models(odd_dir, small_dir, f"{scratch}/tables")
    want = _expected(read_messages(spark, tables_dir).collect())
    rows = replay_quarantined_lines(spark, tables_dir, scratch).collect()
    assert len(rows) == len(want)
    assert {(r.partition, r.offset): (r.outcome, r.page_pv_id, r.ext) for r in rows} == want
    assert all((r.is_abnormal is not None) == (r.outcome == "published") for r in rows)

    topic = TopicSink(path=f"{scratch}/topic").read_back(spark)
    sent = [json.loads(m.value) for m in topic.collect()]
    published = [(r.page_pv_id, r.ext, r.is_abnormal) for r in rows if r.outcome == "published"]
    assert published
    assert sorted(((v.get("page_pv_id"), v.get("ext"), v["is_abnormal"]) for v in sent), key=repr) == sorted(published, key=repr)

    again = replay_quarantined_lines(spark, tables_dir, scratch).collect()
    assert sorted(again, key=repr) == sorted(rows, key=repr)
    assert TopicSink(path=f"{scratch}/topic").read_back(spark).count() == len(sent)
