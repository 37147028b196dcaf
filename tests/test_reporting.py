"""Working with findings, checked against plain-Python versions on small findings tables that
include nulls, repeated titles and a clean server."""

from __future__ import annotations

import datetime as dt

from fleetpulse.operators import reporting as R
from fleetpulse.sources.schemas import FINDING_SCHEMA

T0 = dt.datetime(2026, 3, 1, 10, 0)
T1 = T0 + dt.timedelta(minutes=5)

ROWS = [
    # server, capture, check, priority, group, title, database, subject, details, details_int
    ("a", T0, 1, 1, "Backup", "No recent full backup", "db1", None, "Never backed up", None),
    ("a", T0, 1, 1, "Backup", "No recent full backup", "db2", None, "Last full 3 days ago", 3),
    ("a", T0, 1, 1, "Backup", "No recent full backup", None, None, None, None),
    ("a", T0, 68, 1, "Reliability", "No recent consistency check", "db1", None, "Never checked", None),
    ("a", T0, 50, 50, "Performance", "Max memory above physical", None, None, "65536", 65536),
    ("a", T0, 83, 250, "Server Info", "Build", None, None, "16.0", None),
    ("a", T1, 6, 200, "Wait Stats", "Dominant wait", None, "CXPACKET", "x", 40),
    ("b", T0, 4, 230, "Security", "Sysadmins", None, None, "login1", None),
    ("b", T0, 7, 0, "Informational", "Header", None, None, None, None),
]


def findings(spark):
    return spark.createDataFrame(ROWS, FINDING_SCHEMA)


def snapshots(spark):
    return spark.createDataFrame([("a",), ("b",), ("c",)], "server_name string")


def test_filter_band_and_server_info(spark):
    got = {r.check_id for r in R.filter_findings(findings(spark), 1, 200).collect()}
    assert got == {1, 68, 50, 6}
    got = {r.check_id for r in R.filter_findings(findings(spark), server_info=False).collect()}
    assert 83 not in got and 7 in got


def test_count_includes_clean_server(spark):
    got = {r.server_name: r.findings for r in R.count_findings(findings(spark), snapshots(spark)).collect()}
    assert got == {"a": 7, "b": 2, "c": 0}


def _sort_key(r):
    def k(v):
        return (v is not None, v if v is not None else 0)
    return (k(r[3]), k(r[4]), k(r[5]), k(r[6]), k(r[8]))


def test_rank_matches_python_order(spark):
    ranked = R.rank_findings(findings(spark)).collect()
    got = {(r.server_name, r.check_date, r.check_id, r.database_name, r.report_order) for r in ranked}
    expected = set()
    for cap in {(r[0], r[1]) for r in ROWS}:
        rows = sorted([r for r in ROWS if (r[0], r[1]) == cap], key=_sort_key)
        expected |= {(r[0], r[1], r[2], r[6], i + 1) for i, r in enumerate(rows)}
    assert got == expected


def test_summarize_counts_repeats(spark):
    got = {(r.server_name, r.check_date, r.finding, r.n) for r in R.summarize_findings(findings(spark)).collect()}
    assert ("a", T0, "No recent full backup (3)", 3) in got
    assert ("a", T0, "No recent consistency check", 1) in got
    assert len(got) == 7


def test_delimited_prints_nulls(spark):
    lines = {r.line for r in R.format_delimited(findings(spark)).collect()}
    assert "1,1,Backup,No recent full backup,(N/A),(N/A)" in lines
    assert "50,50,Performance,Max memory above physical,(N/A),65536" in lines


def test_markdown_skips_security_and_edges(spark):
    docs = {(r.server_name, r.check_date): r.markdown for r in R.format_markdown(findings(spark)).collect()}
    assert ("b", T0) not in docs  # only security and priority-0 findings
    doc = docs[("a", T0)]
    assert doc.count("- No recent full backup") == 1
    assert doc.count("    * ") == 6
    assert doc.index("**Priority 1: Backup**") < doc.index("**Priority 1: Reliability**") < doc.index("**Priority 50")


def test_suppress_by_server_database_and_check(spark):
    skips = R.skips_df(spark, [("a", "db1", None), (None, None, 50), ("b", None, None)])
    got = {(r.server_name, r.check_id, r.database_name) for r in R.suppress_findings(findings(spark), skips).collect()}
    assert ("a", 1, "db1") not in got and ("a", 68, "db1") not in got
    assert not any(c == 50 for _, c, _ in got)
    assert not any(s == "b" for s, _, _ in got)
    assert ("a", 1, "db2") in got and ("a", 1, None) in got


def test_findings_as_of_band_is_inclusive(spark):
    f = findings(spark)
    probes = spark.createDataFrame([("a", T0 + dt.timedelta(minutes=15)), ("b", T0 - dt.timedelta(minutes=16))],
                                   "server_name string, probe_time timestamp")
    got = R.findings_as_of(f, probes).collect()
    brute = [r for r in ROWS if r[0] == "a" and abs((r[1] - (T0 + dt.timedelta(minutes=15))).total_seconds()) <= 900]
    assert len(got) == len(brute) == 7


def test_log_messages_defaults(spark):
    snaps = spark.createDataFrame([("a", T0), ("a", T1)], "server_name string, check_date timestamp")
    msgs = spark.createDataFrame([("a", None, "patched", None, None, None), ("a", T0, "rebooted", 99, 5, "Ops")],
                                 R.MESSAGE_SCHEMA)
    got = sorted(R.log_messages(snaps, msgs).select("check_date", "check_id", "priority", "findings_group", "finding")
                 .collect(), key=lambda r: r.finding)
    assert tuple(got[0]) == (T1, 38, 1, "Logged Message", "patched")
    assert tuple(got[1]) == (T0, 99, 5, "Ops", "rebooted")


def test_recommend_metric_prefers_poison_wait(spark):
    rows = [("a", T0, 30, 1, "Wait Stats", "Poison wait", None, "RESOURCE_SEMAPHORE", None, 100),
            ("a", T0, 6, 200, "Wait Stats", "Top wait", None, "CXPACKET", None, 500),
            ("b", T0, 6, 200, "Wait Stats", "Top wait", None, "CXPACKET", None, 500)]
    f = spark.createDataFrame(rows, FINDING_SCHEMA)
    got = {r.server_name: r.metric for r in R.recommend_query_metric(f).collect()}
    assert got == {"a": "memory grant", "b": "reads"}
