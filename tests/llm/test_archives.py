import base64
import gzip
import hashlib
import os
import random

import pytest

from tagtrends.llm import archives

VERSIONS = {
    1: b"1 0 maker\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 maker\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}


def arc(version, captures):
    block = VERSIONS[version]
    more = b"" if version == 1 else b"200 - - 0 x.arc "
    records = [b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain %d\n%s" % (len(block), block)]
    for url, date, body in captures:
        records.append(b"%s 192.0.2.7 %s text/html %s%d\n%s" % (url, date, more, len(body), body))
    return b"\n".join(records) + b"\n"


def http(payload):
    return b"HTTP/1.1 200 OK\r\nX-Test: 1\r\n\r\n" + payload


def write(folder, name, content):
    with gzip.open(f"{folder}/{name}", "wb") as file:
        file.write(content)


@pytest.fixture()
def converted(spark, scratch):
    # Payloads made up to look like record ends and headers.
    payloads = {
        "a": b"same", "b": b"same", "c": b"", "d": b"", "e": b"x\r\n\r\nWARC/1.1\r\n\r\n", "f": b"ends\n", "g": b"\xff\x00\r", "h": b"\n\n",
        "i": b"long " * 200_000,
    }
    rows = [(url.encode(), b"202001%02d000000" % (10 + place), http(body)) for place, (url, body) in enumerate(payloads.items())]
    write(scratch, "one.arc.gz", arc(1, rows[:4]))
    write(scratch, "two.arc.gz", arc(2, rows[4:]))
    write(scratch, "none.arc.gz", arc(2, []))
    archives.convert_arc(spark, scratch, f"{scratch}-warc")
    return payloads, {row.url: row for row in archives.read_warc(spark, f"{scratch}-warc").collect()}


def test_round_trip(converted):
    payloads, found = converted
    assert found.keys() == payloads.keys()
    for url, payload in payloads.items():
        row = found[url]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.captured_at.startswith("2020-01-1") and row.ip == "192.0.2.7"
        if row.record_type == "response":
            assert bytes(row.payload) == payload and row.payload_bytes == len(payload)


def test_the_earliest_of_equal_payloads_is_the_response(converted):
    _, found = converted
    assert {url for url, row in found.items() if row.record_type == "revisit"} == {"b", "d"}
    assert found["b"].refers_to == found["a"].record_id and found["d"].refers_to == found["c"].record_id


def test_report_gives_revisits_the_size_of_their_response(spark, scratch):
    write(scratch, "one.arc.gz", arc(1, [(name, b"20200101000000", http(b"abc")) for name in (b"3", b"1", b"2")]))
    page = archives.F.col("url").cast("long")
    archives.convert_arc(spark, scratch, f"{scratch}-warc", preference=page)
    rows = archives.payload_report(archives.read_warc(spark, f"{scratch}-warc"), page).orderBy("key").collect()
    assert [(row.key, row.payload_bytes, row.record_type, row.refers_to) for row in rows] == [
        (1, 3, "revisit", 3),
        (2, 3, "revisit", 3),
        (3, 3, "response", None),
    ]


@pytest.mark.parametrize(
    ("spoil", "message"),
    [(lambda data: data[:-9], "inside a record"), (lambda data: data.replace(b"text/html", b"text html"), "header line")],
)
def test_damaged_archives_name_their_file(spark, scratch, spoil, message):
    write(scratch, "bad.arc.gz", spoil(arc(1, [(b"a", b"20200101000000", http(b"some text\nand more"))])))
    with pytest.raises(Exception, match=message):
        archives.read_arc(spark, scratch).collect()


def test_absent_header_fields_stay_absent(spark, scratch):
    # Captures made up for the test, as archives from elsewhere may hold them.
    schema = "record_id string, record_type string, url string, ip string, captured_at string, mime string, refers_to string, http_head binary, payload binary, payload_digest string"
    whole = ("urn:1", "response", "http://a", "192.0.2.1", "2020-01-01T00:00:00Z", "text/html", None, bytearray(b"HTTP/1.1 200 OK\r\n\r\n"), bytearray(b"one"), "X")
    bare = ("urn:2", "response", None, None, None, None, None, None, bytearray(b"two"), None)
    again = ("urn:3", "revisit", "http://c", None, None, None, None, None, None, "X")
    archives.write_warc(spark.createDataFrame([whole, bare, again], schema), f"{scratch}/warc")
    found = {row.record_id: row for row in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert found.keys() == {"urn:1", "urn:2", "urn:3"}
    assert (found["urn:2"].ip, found["urn:2"].url, bytes(found["urn:2"].payload)) == (None, None, b"two")
    assert (found["urn:3"].record_type, found["urn:3"].refers_to, found["urn:3"].payload_digest) == ("revisit", None, "X")


def test_archives_are_packed_for_speed(spark, scratch):
    # A payload of made-up words, which tight packing makes clearly smaller.
    drawn = random.Random(5)
    words = ["".join(drawn.choices("abcdefghij", k=drawn.randint(2, 9))) for _ in range(3000)]
    payload = " ".join(words[int(len(words) * drawn.random() ** 3)] for _ in range(200_000)).encode()
    write(scratch, "one.arc.gz", arc(1, [(b"a", b"20200101000000", payload)]))
    archives.convert_arc(spark, scratch, f"{scratch}-warc")
    size = max(os.path.getsize(f"{scratch}-warc/{name}") for name in os.listdir(f"{scratch}-warc"))
    fast, tight = (len(gzip.compress(payload, level)) for level in (1, 6))
    assert size > (fast + tight) / 2
