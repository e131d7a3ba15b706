"""Web archives: exact round trip at any split size, revisits, and foreign bytes."""

import glob
import gzip
import hashlib
import os

import pytest

from runlens.llm.warc import read_archives, write_archives

LARGE = "<p>same page</p>" * 100
PAGES = {
    0: LARGE, 1: LARGE, 2: "small", 3: "small", 4: None, 5: "", 6: "é中\r\n\r\nWARC/1.1\r\n", 7: LARGE,
    8: "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000)), -9: "below zero",
}


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "pages")
    rows = [(key, None if key == 2 else f"http://a.example/{key}\n", html, "x") for key, html in PAGES.items()]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2), path, "2026-01-01T00:00:00Z")
    return path


@pytest.mark.parametrize("split", [1000, 70_000, 16 << 20])
def test_each_record_is_read_once(spark, archives, split):
    found = {r.page_id: r for r in read_archives(spark, archives, split_bytes=split).collect()}
    assert read_archives(spark, archives, split_bytes=split).count() == len(found) == len(PAGES)
    for key, html in PAGES.items():
        payload, row = (html or "").encode(), found[key]
        again = key in (0, 1)
        assert (row.record_type, row.refers_to) == (("revisit", 7) if again else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (None if again else payload)


def test_archives_are_plain_gzip(archives):
    for path in glob.glob(os.path.join(archives, "part-*")):
        with gzip.open(path) as file:
            assert file.read().startswith(b"WARC/1.1\r\n")


def test_other_bytes_between_records_are_passed_over(spark, archives, tmp_path):
    """Deliberately damaged archive: magic numbers without a record behind them."""
    noise = b"\x1f\x8b\x08\x00junk\x1f\x8b" + gzip.compress(b"no archive")
    for i, path in enumerate(sorted(glob.glob(os.path.join(archives, "part-*")))):
        with open(path, "rb") as source:
            (tmp_path / f"part-{i}").write_bytes(noise + source.read() + noise)
    assert read_archives(spark, str(tmp_path), payloads=False, split_bytes=500).count() == len(PAGES)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    assert read_archives(spark, path).count() == 0
