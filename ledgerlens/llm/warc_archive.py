"""Write pages as WARC archives, read them back, and keep one index of all captures.

Records follow WARC 1.1: a page is a ``response`` with its HTTP head and payload; a page whose
payload another page has too is a ``revisit`` that names that page. Each archive gives a sorted run
of captures, and all runs are merged into one index ordered by URL key and time.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import importable, read_table, written
from ledgerlens.session import fresh_dir

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id {id}, payload_bytes long, payload_digest string, "
           "record_type string, refers_to {id}")
ORDER = ["url_key", "captured_at", "page_id"]


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text in UTF-8 as upper-case base32, the form of WARC digests."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), 1 + i, 10), 16, 32), 8, "0") for i in range(0, 40, 10)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write one record per page to gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id is the
    response and the others revisit it. A NULL payload counts as empty; a NULL URL gives no target;
    blanks and controls in a URL are written as %20. Other columns are ignored.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    digests = written(pages.select(F.col(id_col).alias("id"), sha1_base32(payload).alias("digest"),
                                   F.octet_length(payload).alias("bytes")), "payload_digests")
    large = digests.filter(F.col("bytes") >= min_bytes)
    repeated = written(large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                       .filter("n > 1").select("digest", "first"), "repeated_payloads")
    revisits = written(large.join(repeated, "digest").filter("id != first").select("id", "first").distinct(), "revisits")

    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
            .join(revisits, "id", "left"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload"), F.lit(CRLF * 2))
    revisit = F.col("first").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def field(name: str, value: Column | str, before: str = "", after: str = "") -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: {before}"), value, F.lit(after + CRLF)), F.lit(""))

    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit(CRLF),
        field("WARC-Record-ID", F.coalesce(F.col("id").cast("string"), F.lit("")), "<urn:capture:", ">"),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        field("WARC-Payload-Digest", sha1_base32(F.col("payload")), "sha1:"),
        field("WARC-Refers-To", F.col("first").cast("string"), "<urn:capture:", ">"),
        F.when(revisit, f"WARC-Profile: {REVISIT_PROFILE}{CRLF}").otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}Content-Length: "), F.octet_length(block),
        F.lit(CRLF * 2), block)
    (rows.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """A URL with its host's labels reversed, so that a site's captures sort together."""
    rest = url.partition("://")[2]
    host = rest[:min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):]


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields (names in lower case) and block of each record of a gzipped archive."""
    data, at = memoryview(zlib.decompress(archive, wbits=31)), 0
    whole = data.obj
    while at < len(data):
        end = whole.index(b"\r\n\r\n", at)
        lines = bytes(data[at:end]).decode("utf-8", "replace").split(CRLF)
        fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
        at = end + 4
        length = int(fields["content-length"])
        yield fields, data[at:at + length]
        at += length + 4


def captures_of(archive: bytes) -> list[tuple]:
    """An archive's captures in the order of the index; checks each payload against its digest."""
    out = []
    for fields, block in read_records(archive):
        head, _, payload = bytes(block).partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        number = lambda name: fields.get(name, "").removeprefix("<urn:capture:").removesuffix(">") or None
        if fields["warc-type"] == "response":
            size = len(payload)
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload in record {number('warc-record-id')}")
        else:
            size = int(head.lower().rpartition(b"content-length:")[2].split()[0])
        out.append((url_key(fields.get("warc-target-uri", "")), fields["warc-date"], number("warc-record-id"), size,
                    digest, fields["warc-type"], number("warc-refers-to")))
    return out


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted runs with a loser tree: each next item costs one comparison per level."""
    k, done = len(runs), object()
    streams = [iter(r) for r in runs]
    heads = [next(s, done) for s in streams]

    def beats(i: int, j: int) -> bool:
        return heads[i] is not done and (heads[j] is done or heads[i] <= heads[j])

    # Leaf i stands at k + i; each inner node keeps the loser of its match, node 0 the winner.
    winner, losers = [0] * k + list(range(k)), [0] * max(k, 1)
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winner[1] if k > 1 else 0
    while k and heads[best] is not done:
        yield heads[best]
        heads[best] = next(streams[best], done)
        node = (k + best) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(spark: SparkSession, path: str, id_type: str = "bigint", rows_per_range: int = 200_000) -> DataFrame:
    """All captures of the archives in ``path``, ordered by URL key, time and page id.

    Each archive is read into a sorted run. Runs are cut at common keys into ranges of about
    ``rows_per_range`` captures, and each range merges its parts of the runs by itself, so a URL
    with very many captures is spread over ranges too. An empty folder gives no rows.
    """
    importable(spark)
    integral = id_type in ("bigint", "int", "smallint", "tinyint")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = captures_of(content)
                if integral:
                    rows = [(*r[:2], r[2] and int(r[2]), *r[3:6], r[6] and int(r[6])) for r in rows]
                yield _frame(sorted(rows, key=_key))

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: list[list] = []
        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
                item = (_key(row), row)
                if not runs or item[0] < runs[-1][-1][0]:
                    runs.append([])  # the next run begins where the order breaks
                runs[-1].append(item)
        merged = [row for _, row in merge_runs([[_Item(x) for x in r] for r in runs])] if runs else []
        yield _frame(merged)

    schema = CAPTURE.format(id=id_type)
    runs = written(spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema), "capture_runs")
    ranges = runs.count() // rows_per_range + 1
    return runs.repartitionByRange(ranges, *ORDER).mapInPandas(merge, schema)


class _Item(tuple):
    """A capture that is compared by its key alone."""

    def __le__(self, other) -> bool:
        return self[0] <= other[0]


def _key(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] if row[2] is not None else 0


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["url_key", "captured_at", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and return the merged index of captures."""
    pages = read_table(spark, folder, "pages")
    path = fresh_dir(spark, "warc")
    write_archives(pages, path)
    return capture_index(spark, path, pages.schema["page_id"].dataType.simpleString()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
