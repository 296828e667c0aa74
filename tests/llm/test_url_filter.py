from datetime import datetime as at

from urllib.parse import urlsplit

from pyspark.sql import functions as F

from diaryfuse.llm import jobs
from diaryfuse.llm.tables import read

from diaryfuse.llm.url_filter import judge_captures, url_keys, validity_intervals


def day(n):
    return at(2024, 1, n)


ENTRIES = [("ads", "Example.com", day(5), True), ("ads", "example.com", day(10), False), ("ads", "example.com", day(20), True),
           ("spam", "b.org/x/", day(3), True), ("spam", "b.org/x", day(4), True), ("spam", "tie.net", day(2), True),
           ("spam", "tie.net", day(2), False), (None, "c.org", day(1), True), ("spam", None, day(1), True), ("ads", "b.org", None, True)]


def entries(spark):
    return spark.createDataFrame(ENTRIES, "list_name string, pattern string, changed_at timestamp, listed boolean")


def test_intervals(spark):
    found = {tuple(r) for r in validity_intervals(entries(spark)).collect()}
    assert found == {("ads", "example.com", day(5), day(10)), ("ads", "example.com", day(20), None), ("spam", "b.org/x", day(3), None)}


def test_keys(spark):
    keys = lambda url: spark.createDataFrame([(url,)], "u string").select(url_keys(F.col("u"))).first()[0]
    assert keys("https://me@A.b.Org:80/X//y?q=/z#f") == ["a.b.org", "b.org", "a.b.org/x", "a.b.org/x/y"]
    assert keys("http://Host.:80") == ["host"] and keys("a.b.:8") == ["a.b"]


def test_captures_are_judged_as_of_their_fetch_time(spark):
    rows = [(1, "http://example.com/", day(4)), (2, "http://www.example.com/a", day(5)), (3, "http://example.com", day(10)),
            (4, "https://example.com:8080/?q", day(25)), (5, "http://notexample.com", day(25)), (6, "http://b.org/x/y", day(9)),
            (7, "http://b.org/xy", day(9)), (8, None, day(9)), (9, "http://example.com", None), (None, "http://example.com", day(6)),
            (10, "", day(9)), (11, "http://tie.net", day(9))]
    table = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, fetched_at timestamp, pattern string")
    found = judge_captures(table, entries(spark)).collect()
    assert {r.page_id: r.lists for r in found if r.lists} == {2: ["ads"], 4: ["ads"], 6: ["spam"], None: ["ads"]}
    assert len(found) == len(rows) and all(r.blocked == bool(r.lists) for r in found)
    assert judge_captures(table.limit(0), entries(spark).limit(0)).count() == 0


def test_all_fetches_against_replayed_lists(spark, data_root):
    table = f"{data_root}/sf0.01"
    changes = sorted(read(spark, table, "blocklist_changes").collect(), key=lambda c: (c.ChangeTime, c.ChangeID))
    fetches = sorted(read(spark, table, "page_fetches").collect(), key=lambda f: f.FetchTime)
    expected, listed, at = {}, set(), 0
    for fetch in fetches:
        while at < len(changes) and changes[at].ChangeTime <= fetch.FetchTime:
            entry = changes[at].ListName, changes[at].Entry.lower().rstrip("/")
            listed = listed | {entry} if changes[at].Action == "add" else listed - {entry}
            at += 1
        parts = urlsplit(fetch.Url)
        host = parts.hostname.rstrip(".")
        page = f"{host}/{'/'.join(p for p in parts.path.lower().split('/') if p)}/"
        expected[fetch.FetchID] = sorted({name for name, entry in listed if (
            page.startswith(f"{entry}/") if "/" in entry else f".{host}".endswith(f".{entry}"))})
    found = {r.FetchID: r.lists for r in jobs.judge_fetches(spark, table).collect()}
    assert found == expected and 0 < sum(map(bool, found.values())) < len(found)
