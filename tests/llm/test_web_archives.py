import hashlib
import io
import zipfile

from pyspark.sql import functions as F

from satpulse.llm import web_archives
from satpulse.llm.zip_members import stored_members

SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip(spark, out_dir):
    long, other = "<p>é\r\n\r\n</p>" * 200, "x" * 999
    html = [long, None, "", other, other, long, "y" * 1000, long, "a\r\n\r\nb"]
    urls = ["http://a.example/ b", None, "http://a.example/\r\nWARC-Type: x", *["http://b.example/"] * 6]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], SCHEMA)
    packages = web_archives.write_packages(pages.repartition(3), f"{out_dir}/packages")
    got = {r.page_id: r for r in web_archives.read_packages(packages).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        row, revisit = got[i], i in (0, 5)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)


def test_many_tasks_read_a_large_archive(spark, out_dir, monkeypatch):
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 2000)
    pages = spark.range(500).select(
        F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.repeat(F.md5(F.col("id").cast("string")), 40).alias("html")
    )
    records = web_archives.read_packages(web_archives.write_packages(pages.coalesce(1), f"{out_dir}/packages"))
    tasks = records.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in tasks) == 500 and len(tasks) > 10


def test_no_pages(spark, out_dir):
    packages = web_archives.write_packages(spark.createDataFrame([], SCHEMA), f"{out_dir}/packages")
    assert web_archives.read_packages(packages).count() == 0


def test_members_are_found_through_both_kinds_of_directory():
    for large in (False, True):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as archive:
            with archive.open("a/first", "w", force_zip64=large) as member:
                member.write(b"first member")
            archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
            archive.writestr("b", b"second")
            archive.comment = b"a comment"
        found = {m.name: file.getvalue()[m.offset : m.offset + m.size] for m in stored_members(file, len(file.getvalue()))}
        assert found == {"a/first": b"first member", "b": b"second"}


def test_zip64_end_record(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for name in "abc":
            archive.writestr(name, name * 30)
    assert b"PK\6\6" in file.getvalue()
    assert [(m.name, m.size) for m in stored_members(file, len(file.getvalue()))] == [("a", 30), ("b", 30), ("c", 30)]
