"""Serialization of pages to and from WARC records, used by ``web_archive`` tasks.

A response record contains the HTTP headers and the page. A revisit record contains only the headers and
references the response with the same payload. Page ids are stored in two custom fields that other readers ignore.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache
from itertools import chain, tee
from typing import NamedTuple
from uuid import uuid4

from airside.llm import warc_format as warc
from airside.llm.capture_index import CAPTURE_SCHEMA

# ``content`` is the SHA-256 of a response's payload, because SHA-1 is not collision-resistant enough for deduplication.
WRITTEN_RECORD_SCHEMA = f"{CAPTURE_SCHEMA}, record_id string, content binary"
PAGE_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, refers_to long, "
    "payload binary, payload_digest string"
)

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# The profile URI that the WARC standard defines for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for pages without a URL, since WARC-Target-URI is required.
_MISSING_URL_URI = "urn:airside:no-url"


class _PendingRecord(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    payload_digest: str
    block: bytes
    content: bytes | None = None
    original: dict | None = None


@dataclass(frozen=True)
class PageWriter:
    """Writes a task's rows to new files of about ``file_bytes``, yielding a ``WRITTEN_RECORD_SCHEMA`` row per record."""

    folder: str
    file_bytes: int
    captured_at: datetime

    def responses(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Write a response record for each (page id, URL, payload) row."""

        def build_record(
            page_id: int | None, url: str | None, payload: bytes
        ) -> _PendingRecord:
            block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + payload
            return _PendingRecord(
                page_id,
                url,
                "response",
                warc.sha1_digest(payload),
                block,
                hashlib.sha256(payload).digest(),
            )

        return self._write(build_record(*row) for row in rows)

    def revisits(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Write a revisit record for each (page id, URL, payload size, original response) row.

        The original response is a ``WRITTEN_RECORD_SCHEMA`` row.
        """

        def build_record(
            page_id: int | None, url: str | None, payload_size: int, original: dict
        ) -> _PendingRecord:
            block = _HTTP_HEADER_TEMPLATE.format(payload_size).encode()
            return _PendingRecord(
                page_id,
                url,
                "revisit",
                original["payload_digest"],
                block,
                original=original,
            )

        return self._write(build_record(*row) for row in rows)

    def _write(self, records: Iterator[_PendingRecord]) -> Iterator[tuple]:
        for first_record in records:
            with warc.MemberWriter(self.folder, ".warc.gz") as writer:
                warcinfo_headers = {
                    "WARC-Filename": writer.filename,
                    "Content-Type": "application/warc-fields",
                }
                writer.add(
                    warc.pack_record(
                        self._headers("warcinfo") | warcinfo_headers,
                        b"software: airside\r\n",
                    )
                )
                for record in chain([first_record], records):
                    headers = self._headers(record.record_type) | self._page_headers(
                        record
                    )
                    location = writer.add(warc.pack_record(headers, record.block))
                    original_location = record.original and tuple(
                        record.original[name] for name in warc.MemberLocation._fields
                    )
                    page_fields = (
                        record.page_id,
                        record.url,
                        record.record_type,
                        record.payload_digest,
                    )
                    yield *page_fields, *location, original_location, headers[
                        "WARC-Record-ID"
                    ], record.content
                    if writer.size >= self.file_bytes:
                        break

    @property
    def _date(self) -> str:
        return f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def _headers(self, record_type: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Date": self._date,
        }

    def _page_headers(self, record: _PendingRecord) -> dict:
        headers = {
            "WARC-Target-URI": _target_uri(record.url),
            "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": record.page_id,
        }
        if original := record.original:
            headers |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
                "WARC-Refers-To-Date": self._date,
                "Refers-To-Page-ID": original["page_id"],
            }
        return headers


def fetch_pages(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a ``PAGE_SCHEMA`` row for each (file name, offset, length, original response location) row.

    The original response location is set only for revisits.
    """
    location_rows, reference_rows = tee(rows)
    records = warc.read_members(
        folder, (warc.MemberLocation(*location) for *location, _ in location_rows)
    )
    for record, (*_, original_location) in zip(records, reference_rows, strict=True):
        headers, block = warc.unpack_record(record)
        if original_location:
            block = _read_response_block(
                folder, warc.MemberLocation(**original_location)
            )
        payload = block.partition(warc.HEADER_END)[2]
        url = headers["WARC-Target-URI"]
        if (
            headers["WARC-Payload-Digest"]
            != f"sha1:{(digest := warc.sha1_digest(payload))}"
        ):
            raise ValueError(
                f"the payload of the record {headers['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            headers.get(name) and int(headers[name])
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        captured_at = datetime.fromisoformat(headers["WARC-Date"])
        yield page_id, None if url == _MISSING_URL_URI else url, captured_at, headers[
            "WARC-Type"
        ], refers_to, payload, digest


@lru_cache(maxsize=1)
def _read_response_block(folder: str, place: warc.MemberLocation) -> bytes:
    """Read a response's content block. Its revisits are written contiguously, so one cache entry is enough."""
    (record,) = warc.read_members(folder, [place])
    return warc.unpack_record(record)[1]


def _target_uri(url: str | None) -> str:
    return _MISSING_URL_URI if url is None else url
