"""Test WARC file round trips, and index lookups against a plain filter. All pages used here are synthetic."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airside.llm import warc_format, web_archive
from airside.llm.capture_index import find_candidate_blocks
from airside.llm.jobs import run_archived_pages
from airside.llm.url_keys import url_key
from airside.llm.web_archive import WebArchive
from airside.sources.tables import create_literal_df, export_table
from tests.llm.samples import run_reference_sql, generate_text, with_colliding_columns
from tests.support.tables import (
    NOON,
    assert_same_rows,
    at,
    collect_dicts,
    collect_tuples,
)

SCHEMA = "page_id long, url string, html string"
LONG_URL = "https://long.example.org/" + "deep/" * 60
HOSTS = [
    "example.com",
    "a.example.com",
    "example.com:8080",
    "examples.com",
    "example.org",
]
SITE_PAGES = [
    (100 + n, f"http://{HOSTS[n % 5]}/{n % 7}/{n}", f"<p>{n % 150}</p>")
    for n in range(200)
]
SITE_PAGES += [(400 + n, "http://hot.example.net/", f"<p>{n}</p>") for n in range(100)]
SITE_PAGES += [(600 + n, f"{LONG_URL}{n}", "") for n in range(12)]
EDGE_CASE_PAGES = [
    (0, None, "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    (1, "", None),
    (2, "not a url", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    (3, "http://пример.example/😀?\x85 ", "É \x00 😀"),
    (3, "http://пример.example/😀?\x85 ", "É \x00 😀"),
    (3, "http://[::1]:80/\x01", "another page under that id"),
    (None, "http://example.com/\r\nWARC-Type: forged", "É \x00 😀"),
    (None, None, "nameless"),
    (None, None, "nameless"),
    (-(2**63), "http://big.example.com/", generate_text(0, 400_000)),
]


def make_urls_df(spark, *urls: str | None):
    return create_literal_df(spark, "url string", [[url] for url in urls])


@pytest.fixture(scope="module")
def site(splitting_spark, tmp_path_factory) -> WebArchive:
    session = splitting_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive = WebArchive(
        session,
        str(tmp_path_factory.mktemp("an archive")),
        file_bytes=20_000,
        block_bytes=1_000,
    )
    archive.add(
        with_colliding_columns(create_literal_df(session, SCHEMA, SITE_PAGES)),
        NOON,
        min_revisit_bytes=9,
    )
    return archive


def test_url_key_reverses_host_and_canonicalises_url(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://m.example.com.:8080": "com,example,m:8080)/",
        "example.com/a b?": "com,example)/a%20b",
        "http://[::1]:80/": "[::1])/",
        None: "",
    }
    assert (
        dict(
            collect_tuples(
                make_urls_df(spark, *expected_keys).select("url", url_key(F.col("url")))
            )
        )
        == expected_keys
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "pages", "archived_pages")
    assert_same_rows(collect_dicts(run_archived_pages(spark, corpus_dir)), expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_PAGES + SITE_PAGES, []], ids=["odd", "empty"]
)
def test_edge_case_rows_round_trip(spark, tmp_path, output_dir, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pages_df = create_literal_df(session, SCHEMA, rows)
    archive = WebArchive(session, output_dir)
    export_table(pages_df.repartition(3), str(tmp_path), "pages")
    actual = collect_dicts(run_archived_pages(session, str(tmp_path), output_dir))
    assert_same_rows(actual, run_reference_sql(tmp_path, "pages", "archived_pages"))

    records = collect_tuples(
        archive.read(archive.find(pages_df)), "page_id", "url", "payload"
    )
    expected_records = [
        (page_id, url and re.sub("[\r\n]", "", url).replace(" ", "%20"), html or "")
        for page_id, url, html in rows
    ]
    assert Counter(
        (page_id, url, payload.decode()) for page_id, url, payload in records
    ) == Counter(expected_records)


def test_output_files_are_valid_warc(site):
    records = []
    for path in Path(site.root, "warc").iterdir():
        data = gzip.decompress(path.read_bytes())
        file_records = []
        while data:
            header_bytes, data = data.split(b"\r\n\r\n", 1)
            version, *lines = header_bytes.decode().split("\r\n")
            file_records.append(record := dict(line.split(": ", 1) for line in lines))
            size = int(record["Content-Length"])
            assert (version, data[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
            record["block"], data = data[:size], data[size + 4 :]
        assert (file_records[0]["WARC-Type"], file_records[0]["WARC-Filename"]) == (
            "warcinfo",
            path.name,
        )
        assert path.stat().st_size < 21_000
        records += file_records[1:]

    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(records_by_id) == len(SITE_PAGES)
    assert len(revisits) == sum(
        n - 1
        for html, n in Counter(row[2] for row in SITE_PAGES).items()
        if len(html) >= 9
    )
    for record in revisits:
        assert (
            records_by_id[record["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == record["WARC-Payload-Digest"]
        )
        assert b"<p>" not in record["block"]


@pytest.mark.parametrize(
    ("scope", "wanted", "pattern"),
    [
        (
            "exact",
            [
                "https://www.example.com/1/15#x",
                "http://example.com/1/15",
                "http://example.com/1/1",
            ],
            r"m/1/15$",
        ),
        (
            "exact",
            ["hot.example.net", f"{LONG_URL}1", "http://zzz.zz/", "http://a.aa/"],
            r"hot\.|deep/1$",
        ),
        (
            "prefix",
            ["http://example.org/3", "http://example.org/3/1", f"{LONG_URL}1"],
            r"/example.org/3|deep/1",
        ),
        ("host", ["http://example.com/any"], r"//example\.com"),
        (
            "domain",
            ["http://example.com/", "http://a.example.com/"],
            r"[/.]example\.com",
        ),
    ],
)
def test_lookup_returns_each_record_in_scope_once(site, scope, wanted, pattern):
    actual = collect_tuples(
        site.find(make_urls_df(site.spark, *wanted), scope), "page_id"
    )
    assert (
        sorted(actual)
        == [(page_id,) for page_id, url, _ in SITE_PAGES if re.search(pattern, url)]
        != []
    )


def test_lookup_prunes_index_blocks_and_hot_key_spans_shards(site):
    def collect_candidate_blocks(url: str) -> list[tuple]:
        return collect_tuples(
            find_candidate_blocks(
                make_urls_df(site.spark, url),
                "exact",
                site.shards(),
                f"file:{site.root}/index",
            )
        )

    assert len(collect_candidate_blocks("http://example.com/1/15")) == 1
    assert collect_candidate_blocks("http://zzz.zz/") == []
    assert (
        len(
            {
                filename
                for filename, *_ in collect_candidate_blocks("http://hot.example.net/")
            }
        )
        > 1
    )


def test_only_successful_runs_append_to_archive(spark, output_dir, monkeypatch):
    def add_crawl(day: int) -> None:
        archive.add(
            create_literal_df(
                spark, SCHEMA, [(day, "http://example.com/", f"day {day}")]
            ),
            at(days=day),
        )

    archive = WebArchive(spark, output_dir)
    urls_df = make_urls_df(spark, "http://example.com/")
    add_crawl(0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(web_archive, "write_index", lambda *_: 1 / 0)
        add_crawl(1)
    add_crawl(2)
    actual = collect_tuples(
        archive.read(archive.find(urls_df)), "captured_at", "payload"
    )
    assert sorted(actual) == [(NOON, b"day 0"), (at(days=2), b"day 2")]


def test_detects_corrupt_record_and_revisit_digest_mismatch(site):
    record = warc_format.pack_record({"WARC-Type": "response"}, b"hello")
    with pytest.raises(ValueError, match="damaged"):
        warc_format.unpack_record(record.replace(b"hello", b"jello"))

    revisits_df = site.find(make_urls_df(site.spark, "http://hot.example.net/")).filter(
        "record_type = 'revisit'"
    )
    with pytest.raises(PySparkException, match="does not match its digest"):
        site.read(
            revisits_df.withColumn("original", F.struct("filename", "offset", "length"))
        ).collect()


def test_incomplete_file_keeps_temporary_suffix(tmp_path):
    with pytest.raises(InterruptedError), warc_format.MemberWriter(
        f"file:{tmp_path}", ".warc.gz"
    ) as writer:
        writer.add(b"half")
        raise InterruptedError
    assert [path.suffix for path in tmp_path.iterdir()] == [".open"]
