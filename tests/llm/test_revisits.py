"""Revisits against a search through all earlier responses, over invented captures."""

from __future__ import annotations

import datetime
import random

from tablekit.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id long, url string, ts timestamp, kind string, etag string, last_modified string, "
          "headers array<struct<name string, value string>>, body string, page string, slot long")
START = datetime.datetime(2024, 1, 1)


def test_latest_earlier_response_with_matching_validators(spark):
    rng = random.Random(1)
    rows = []
    for i in range(500):
        url = rng.choice(["http://a.org/x", "HTTP://A.org:80/x#top", "http://b.org", "https://b.org/", None])
        kind = rng.choice(["response", "revisit", "revisit"])
        ts = rng.choice([None, *[START + datetime.timedelta(hours=rng.randrange(300)) for _ in range(20)]])
        rows.append((i, url, ts, kind, rng.choice(['"1"', 'W/"1"', '"2"', None]), rng.choice(["mon", "tue", None]),
                     [("Date", f"d{i}"), ("Server", f"s{i}")], f"body {i}" if kind == "response" else None, "p", 0))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows + rows[:20], SCHEMA)).collect()}
    page = {"http://a.org/x": 1, "HTTP://A.org:80/x#top": 1, "http://b.org": 2, "https://b.org/": 2}
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, ts, kind, etag, modified, *_ in rows:
        if kind == "response":
            continue
        earlier = [r for r in rows if url and ts and r[3] == "response" and r[1] and r[2] and page[r[1]] == page[url] and r[2] <= ts]
        best = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        want = "missing"
        if best:
            a, b = (etag and best[4]) and (etag.strip("W/"), best[4].strip("W/")) or (modified, best[5])
            want = "resolved" if a and a == b else "changed"
        r = got[i]
        assert (r.status, r.refers_to) == (want, best and best[0])
        server = best[0] if want == "resolved" else i
        assert {tuple(h) for h in r.headers} == {("Date", f"d{i}"), ("Server", f"s{server}")}
        assert r.body == (f"body {best[0]}" if want == "resolved" else None)


def test_canonical_url_and_empty_table(spark):
    urls = ["HTTPS://Ex.org:443?q=A#f", "http://ex.org/?q=A", "no scheme#x", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(canonical_url(df.url)).collect()] == ["http://ex.org/?q=A"] * 2 + ["no scheme", None]
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
