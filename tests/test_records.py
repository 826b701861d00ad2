"""One made-up page view from raw line to published record, every value worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from pvlens.operators import enrich
from pvlens.operators.detail import Lookups, conform_to_schema, ods_to_detail, project_narrow, project_wide, record_json
from pvlens.operators.parse import drop_unparsed, parse_messages
from pvlens.plans import detail
from pvlens.schemas import FIELD_SEPARATOR, MESSAGE_SCHEMA, RAW_FIELD_NAMES
from pvlens.sources import models as store

AGENT = "Mozilla/5.0 (Phone X12; DroidOS 9.1) Fox/88.0 examplebot"
RAW = {
    "log_version": "3", "log_time": "1772409600", "log_time_stamp": "1772409600123", "vst_cookie": "c1", "vst_ip": "1.2.3.4", "vst_device_resolution": "1080_1920",
    "page_pv_id": "p1", "page_url": "https://Shop.example.com/a?b=1#c", "page_type_id": "4", "page_sub_type_id": "2", "source_id": "12", "spm_cnt": "a1.b2",
    "is_abnormal": "1", "business": "wap", "vst_user_agent": AGENT, "is_new_user": "0",
}
RULES = [
    (1, "device", 2, "Phone", 5, "phone", None), (2, "device", 1, "Tablet", 6, "tablet", None), (3, "brand", 1, r"Phone (\w+)", 0, None, "Acme"),
    (4, "os", 1, r"DroidOS ([\d.]+)", 7, "droid", None), (5, "browser", 1, r"Fox/(\d+)", 8, "fox", None), (6, "crawler", 1, "(?i)EXAMPLEBOT", 0, None, None),
]
RULE_SCHEMA = "rule_id INT, family STRING, rank INT, pattern STRING, out_id INT, out_type STRING, out_brand STRING"
#: The 44 declared columns in order, with this view's values.
NARROW = [
    ("log_version", 3), ("log_time", 1772409600), ("log_time_stamp", 1772409600123), ("js_version", None), ("vst_cookie", "c1"), ("vst_device_id", 5),
    ("vst_browser_id", 8), ("vst_device_type", "phone"), ("vst_device_resolution", "1080_1920"), ("vst_os_type", "droid"), ("vst_os_version", "9.1"),
    ("vst_browser_type", "fox"), ("vst_browser_version", "88"), ("page_pv_id", "p1"), ("page_url", RAW["page_url"]), ("page_url_no_params", "https://Shop.example.com/a"),
    ("page_url_host", "shop.example.com"), ("page_type_id", 4), ("page_type", "item"), ("refer_url", None), ("refer_url_no_params", None), ("refer_url_host", None),
    ("refer_pv_id", None), ("source_id", "12"), ("spm_cnt", "a1.b2"), ("spm_pre", None), ("scm_cnt", None), ("spm_cnt_a", "a1"), ("spm_cnt_b", "b2"), ("spm_pre_a", None),
    ("spm_pre_b", None), ("spm_pre_c", None), ("spm_pre_d", None), ("scm_cnt_a", None), ("scm_cnt_b", None), ("scm_cnt_c", None), ("scm_cnt_d", None), ("is_crawler", 1),
    ("is_abnormal", 1.0), ("abnormal_rule", None), ("business", "wap"), ("vst_user_agent", AGENT), ("ext", None), ("is_new_user", 0),
]
SLOTS = [16.90906, 5.0, 8.0, 1080.0, 1920.0, 4.0, 12.0, 0.0]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables that hold this view, its lookups and three saved forests."""
    folder = str(tmp_path_factory.mktemp("records"))
    line = FIELD_SEPARATOR.join(RAW.get(name, "") for name in RAW_FIELD_NAMES)
    other = FIELD_SEPARATOR.join({**RAW, "business": "WAP", "vst_user_agent": "", "is_abnormal": ""}.get(name, "") for name in RAW_FIELD_NAMES)
    at = dt.datetime(2026, 3, 2)
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write([(None, line, "t", 0, 1, at, 0), (None, other, "t", 0, 2, at, 0)], MESSAGE_SCHEMA, "pv_messages")
    write(RULES, RULE_SCHEMA, "agent_rules")
    write([(16777216, 16909060, 1, 2, None), (16909061, 16909062, 9, 9, 9)], "ip_from BIGINT, ip_to BIGINT, country_id INT, province_id INT, city_id INT", "ip_ranges")
    write([(4, 1, "item", "old"), (4, 2, "item", "new"), (5, 2, "list", "new")], "page_type_id INT, page_sub_type_id INT, page_type STRING, page_sub_type STRING", "page_types")
    write([("12", "1", "2", None, None)], "source_id STRING, source_first_id STRING, source_second_id STRING, source_third_id STRING, source_fourth_id STRING", "traffic_sources")
    meta, nodes = [], []
    leaf = lambda path, node, value: (path, 0, node, (value, 1.0), 0.0, True, None, None, None, None)
    # The wap forest flags a resolution width up to 1080, the pc forest nothing.
    for date, segment in (("20260306", "wap"), ("20260305", "pc"), ("20260304", "pc")):
        path = f"{date}/{segment}/{store.FOREST_NAME}"
        meta.append((path, date, segment, store.FOREST_NAME, None, None, "Classification", None, "Vote", 1, [1.0], None, 8))
        if segment == "wap":
            nodes += [(path, 0, 1, (0.0, 0.5), 0.5, False, (3, 1080.0, 0, []), 2, 3, 0.5), leaf(path, 2, 1.0), leaf(path, 3, 0.0)]
        else:
            nodes.append(leaf(path, 1, 0.0))
    write(meta, store.META_SCHEMA, "model_meta")
    write(nodes, store.NODE_SCHEMA, "model_nodes")
    return folder


@pytest.fixture(scope="module")
def record(spark, tables):
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    lookups = Lookups(read("agent_rules"), read("ip_ranges"), read("page_types"), read("traffic_sources"))
    return ods_to_detail(drop_unparsed(parse_messages(read("pv_messages"))), lookups).where("business = 'wap'")


def test_the_narrow_record_has_the_declared_columns_in_order(record):
    assert list(project_narrow(record).first().asDict().items()) == NARROW
    assert list(conform_to_schema(record).first().asDict().items()) == NARROW


def test_a_missing_declared_column_is_refused(record):
    with pytest.raises(ValueError, match="page_type_id"):
        conform_to_schema(record.drop("page_type_id"))


def test_the_wide_record_adds_places_names_and_levels(record):
    wide = project_wide(record).first().asDict()
    assert len(wide) == 67 and {k: wide[k] for k, _ in NARROW} == dict(NARROW)
    assert [wide[k] for k in ("vst_country_id", "vst_province_id", "vst_city_id")] == [1, 2, None]
    assert [wide[k] for k in ("page_sub_type", "vst_device_brand", "vst_device_model", "vst_os_id")] == ["new", "Acme", "X12", 7]
    assert [wide[f"source_{n}_id"] for n in ("first", "second", "third", "fourth")] == ["1", "2", None, None]


def test_the_published_value_names_every_column(record):
    value = json.loads(record.select(record_json().alias("v")).first().v)
    assert len(value) == 67 and {k: value[k] for k, _ in NARROW} == dict(NARROW)


def test_features_follow_the_slot_order(spark, tables):
    labelled = {r.offset: tuple(r)[2:] for r in detail.labelled_features(spark, tables).collect()}
    assert labelled[1] == pytest.approx((1.0, *SLOTS))
    assert labelled[2] == pytest.approx((-1.0, SLOTS[0], -1.0, -1.0, *SLOTS[3:]))
    assert {r.offset: r.features for r in detail.feature_vector(spark, tables).collect()}[1] == pytest.approx(SLOTS)


def test_crawlers_are_found_by_their_agent_alone(spark, tables):
    rules = enrich.load_agent_rules(spark.read.parquet(f"{tables}/agent_rules.parquet"))
    agents = spark.createDataFrame([("an ExampleBot",), ("Phone",), ("",), (None,)], "vst_user_agent STRING")
    assert [r.is_crawler for r in enrich.enrich_crawler_flag(agents, rules).collect()] == [1, 0, 0, 0]


@pytest.mark.parametrize("per_plan", [400, 40])
def test_any_number_of_rules_matches_in_order_of_rank(spark, monkeypatch, per_plan):
    """Rules and agents made up for the test, matched by Python's own expressions too."""
    monkeypatch.setattr(enrich, "RULES_PER_PLAN", per_plan)
    size = 1_200 if per_plan == 400 else 120
    patterns = {f: [f"{f[0]}{i}x(\\d*)" if i % 3 else f"{f[0]}{i}x" for i in range(size // 4)] for f in enrich.AGENT_FAMILIES}
    rules = [(0, f, rank, p, rank, f"type {rank}", f"brand {rank}") for f, own in patterns.items() for rank, p in enumerate(own)]
    compiled = {f: list(map(re.compile, own)) for f, own in patterns.items()}
    agents = [None, "", "none"] + [f"d{i}x7 b{i * 7 % 320}x o{i + 1}x55 b{i}x1 d{i // 2}x" for i in range(0, size // 4, 9)]
    views = spark.createDataFrame([(i, a) for i, a in enumerate(agents * 2)], "n INT, vst_user_agent STRING")
    got = {r.n: r for r in enrich.enrich_user_agents(views, enrich.load_agent_rules(spark.createDataFrame(rules, RULE_SCHEMA))).collect()}
    assert len(got) == len(agents) * 2
    for n, agent in enumerate(agents * 2):
        first = {f: next(((i, m) for i, p in enumerate(own) if (m := p.search(agent or ""))), None) for f, own in compiled.items()}
        version = lambda f: (first[f][1].group(1) or None) if first[f] and first[f][1].re.groups else None
        place = lambda f: first[f] and first[f][0]
        assert (got[n].vst_device_id, got[n].vst_os_id, got[n].vst_browser_id) == (place("device"), place("os"), place("browser"))
        assert (got[n].vst_device_model, got[n].vst_os_version, got[n].vst_browser_version) == (version("brand"), version("os"), version("browser"))
        assert got[n].vst_device_brand == (None if first["brand"] is None else f"brand {place('brand')}")
