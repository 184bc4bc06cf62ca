"""WARC archives: exact round trips, equal files from equal pages, and damage that is noticed."""

import gzip
import hashlib
import io
import os

import pytest

from mealflow.llm import archives

SCHEMA = "page_id BIGINT, url STRING, html STRING, payload STRING, shard INT"


@pytest.fixture(scope="module")
def pages():
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    texts = [None, "", "short", "short", long, long, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "z" * 300_000, "\r\n\r\n" * 50]
    return [(i * 7 - 14, [None, "http://a/b c\r\nWARC-Type: x", "http://é/"][i % 3], t, "p", 3) for i, t in enumerate([*texts, *texts[4:]])]


def _files(path):
    return {n: open(f"{path}/{n}", "rb").read() for n in os.listdir(path) if n.endswith(".warc.gz")}


def test_archives_give_back_every_page(spark, pages, tmp_path):
    docs = spark.createDataFrame(pages, SCHEMA)
    manifest = archives.write_archives(docs, str(tmp_path / "a"), file_bytes=500).collect()
    got = {r["page_id"]: r for r in archives.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(pages) == sum(r["n_records"] for r in manifest)
    first = {}
    for i, _, text, _, _ in sorted(pages, key=lambda p: p[0]):
        data = (text or "").encode()
        stays = first.setdefault(data, i) if len(data) >= 100 else i
        row = got[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if stays == i else ("revisit", stays))
        assert row["payload"] == (data if stays == i else None)
    files = _files(tmp_path / "a")
    assert {(r["file"], r["n_bytes"], r["sha256"]) for r in manifest} == {(n, len(d), hashlib.sha256(d).hexdigest()) for n, d in files.items()}
    assert not [n for n in os.listdir(tmp_path / "a") if n.startswith("temporary")]
    # Files in order of their names hold the records in order of their ids.
    ids = [r["page_id"] for n in sorted(files) for r in archives.records(io.BytesIO(gzip.decompress(files[n])))]
    assert ids == sorted(got)
    # The same pages in another order and layout give the same files.
    archives.write_archives(docs.repartition(5, "html"), str(tmp_path / "b"), file_bytes=500)
    assert _files(tmp_path / "b") == files


def test_damage_is_noticed_and_folders_are_not_reused(spark, pages, tmp_path):
    docs = spark.createDataFrame(pages[:3], SCHEMA)
    manifest = archives.write_archives(docs, str(tmp_path / "a")).collect()
    with pytest.raises(Exception, match="(?i)already exists"):
        archives.write_archives(docs, str(tmp_path / "a"))
    file = tmp_path / "a" / next(r["file"] for r in manifest if r["n_records"])
    file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"200 OK", b"404 OK")))
    with pytest.raises(Exception, match="is damaged"):
        archives.read_archives(spark, str(tmp_path / "a")).collect()


def test_no_pages_give_an_empty_manifest(spark, tmp_path):
    assert archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a")).count() == 0
    assert archives.read_archives(spark, str(tmp_path / "a")).count() == 0
