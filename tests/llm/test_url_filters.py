"""Hosts, rules and spread trust against plain Python, on invented pages."""

from __future__ import annotations

import pytest

from tablekit.llm.url_filters import RULES, host_links, spread, url_verdicts

SCHEMA = "page_id long, url string, html string, host string, trust double"


def _link(*hosts):
    return " ".join(f'<a href="https://{h}/p">x</a>' for h in hosts)


def test_rules_and_parts(spark):
    urls = {1: ("https://Sub.Example.NET/en/a?x#y", "sub.example.net", "/en/a", "example.net/en/"),
            2: ("http://a.net", "a.net", "", None), 3: ("http://a.net/?q", "a.net", "/", "net/"),
            4: (None, "", "", None), 5: ("no scheme/net/", "", "", None), 6: ("x://org/fr/?a://b", "org", "/fr/", "org/fr/"),
            7: ("http://xexample.com/de/1", "xexample.com", "/de/1", None), 8: ("http://É.example.com/de/", "É.example.com", "/de/", "example.com/de/")}
    rows = [(i, u[0], None, "h", 1.0) for i, u in urls.items()]
    got = url_verdicts(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.host, r.path, r.rule) == urls[r.page_id][1:]
        assert r.verdict == RULES.get(r.rule, r.verdict)
    assert {r.page_id: r.verdict for r in got}[4] == "allow"
    assert url_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trust_and_distrust_spread(spark):
    pages = [(1, "http://good.org/fr/1", _link("friend.com", "good.org")), (2, "http://friend.com/", _link("other.com")),
             (3, "http://bad.net/x", ""), (4, "http://fan.com/", _link("bad.net")), (5, "http://other.com/", None),
             (6, "http://alone.com/", "")]
    df = spark.createDataFrame([(*p, "h", 1.0) for p in pages], SCHEMA)
    verdicts = {r.page_id: r.verdict for r in url_verdicts(df).collect()}
    assert verdicts == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow"}
    seeds = spark.createDataFrame([("good.org", "trust"), ("bad.net", "distrust")], "host string, kind string")
    scores = {r.host: r for r in spread(host_links(df), seeds).collect()}
    assert scores["friend.com"].trust == pytest.approx(0.15 * 0.85)
    assert scores["other.com"].trust == pytest.approx(0.15 * 0.85**2)
    assert scores["fan.com"].distrust == pytest.approx(0.15 * 0.85)
