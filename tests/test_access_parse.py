"""Access-line parsing and quarantine reasons on hand-made lines."""

from logbrook.functions.access import parse_access_fields
from logbrook.functions.text import TAB, java_split

GOOD = ["rid", "2026-03-02 10:00:01", "Shop.example.test", "GET /a/b?x=1 HTTP/1.1", " 10.0.0.1 ",
        "200", "-", "-", "agent", "12"]


def line(**changes):
    fields = list(GOOD)
    for i, v in changes.items():
        fields[int(i[1:])] = v
    return TAB.join(fields)


def parse(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, v string")
    return {r.id: r for r in parse_access_fields(df.select("id", java_split("v", TAB).alias("fields"))).collect()}


def test_good_line_is_typed(spark):
    r = parse(spark, [line()])[0]
    assert r.reason is None
    assert (r.method, r.path, r.client_ip, r.status, r.bytes, r.referer, r.duration_ms) == (
        "GET", "/a/b", "10.0.0.1", 200, None, None, 12)
    assert r.vhost == "Shop.example.test"


def test_other_time_form(spark):
    r = parse(spark, [line(f1="02/Mar/2026:10:00:01 +0000")])[0]
    assert r.reason is None and r.event_time.hour == 10


def test_reasons_in_order(spark):
    cases = {
        "short": "a\tb\tc",
        "long": line() + "\textra",
        "bad_time": line(f1="2026-03-02T10:00:01"),
        "bad_request": line(f3="GET  /a HTTP/1.1"),
        "no_client": line(f4="   "),
        "bad_number": line(f5="abc"),
    }
    got = parse(spark, list(cases.values()))
    assert [got[i].reason for i in range(len(cases))] == list(cases)
    assert all(got[i].client_ip is None for i in range(len(cases)))


def test_number_checks(spark):
    got = parse(spark, [line(f5="600"), line(f6="12x"), line(f9="-"), line(f9="12\r"), line(f5=" 200"),
                        line(f6="123", f7="http://r/x")])
    assert [got[i].reason for i in range(5)] == ["bad_number"] * 5
    assert got[5].reason is None and got[5].bytes == 123 and got[5].referer == "http://r/x"


def test_trailing_separators_make_a_short_line(spark):
    got = parse(spark, [TAB.join(GOOD[:9]) + TAB])
    assert got[0].reason == "short"
