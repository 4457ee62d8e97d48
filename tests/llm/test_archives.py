"""Reading ARC headers of both versions and of damaged files.  All archives are made up for the test."""

from __future__ import annotations

from lakewatch.llm.archives import ARC_FIELDS, parse_arc, payload_digest


def arc(version, *records):
    block = f"{version} 0 Test\n{' '.join(ARC_FIELDS[version])}\n".encode()
    head = f"filedesc://t.arc 0.0.0.0 20240131 text/plain {len(block)}\n".encode()
    return head + block + b"\n" + b"\n".join(records) + b"\n"


def test_both_versions_and_records_without_http():
    http = b"HTTP/1.0 200 OK\nContent-Type: text/html\n\nbody\n\n"
    first = b"http://a/with blank 1.2.3.4 20240131120000 text/html %d\n" % len(http) + http
    second = b"dns:a 1.2.3.4 19990101 text/dns 200 - - 0 t.arc 3\nabc"
    version, page = parse_arc("t.arc", arc(1, first))
    assert (version["record_type"], page["record_type"], page["target_uri"]) == ("warcinfo", "response", "http://a/with blank")
    assert (page["payload"], page["date"], page["payload_digest"]) == (b"body\n\n", "2024-01-31T12:00:00Z", payload_digest(b"body\n\n"))
    _, name = parse_arc("t.arc", arc(2, second))
    assert (name["record_type"], name["payload"], name["date"]) == ("resource", b"abc", "1999-01-01T00:00:00Z")
    assert page["record_id"] == list(parse_arc("t.arc", arc(1, first)))[1]["record_id"]


def test_damage_ends_a_file_with_an_error():
    good = b"http://a/ 1.2.3.4 20240131120000 text/html 3\nabc"
    for bad in (good.replace(b" 3\n", b" 300\n"), good.replace(b" 3\n", b" x\n")):
        rows = list(parse_arc("t.arc", arc(1, good, bad, good)))
        assert [r.get("record_type") for r in rows] == ["warcinfo", "resource", None] and "t.arc at byte" in rows[-1]["error"]
    assert list(parse_arc("t.arc", b"")) == []
