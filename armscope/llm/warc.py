"""Web archives (WARC 1.1): written by Spark's text writer, read by a Python data source.

Pages with the same payload are stored once: the page with the smallest id is
the response, and the others are revisit records that refer to it.  The reader
plans one task per group of files, parses a record's headers first, and skips
the payload of every record that a pushed filter rules out.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from armscope.llm.tables import stored
from armscope.sources.results import work_folder
from armscope.sources.tables import read_table

BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Small files are read together up to this many bytes a task.
TASK_BYTES = 32 << 20
SCHEMA = ("file string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns whose filters are judged on the headers alone, with the header that holds each.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of bytes: 20 bits of the hexadecimal digest give four letters."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws(BREAK, *[F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v) for k, v in fields])


def archive_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One column with the WARC record of each page, without the blank lines between records.

    Among pages with equal payloads (null: empty) those with the smallest id are
    responses.  A page without an id is always a response and never referred to.
    Blanks and control characters of a URL become %20; a null URL has no header.
    """
    payload = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(pages[page_id].alias("id"), pages[url].alias("url"), payload.alias("payload"),
                        base32_sha1(payload.cast("binary")).alias("digest"))
    firsts = stored(rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n"))
                    .where("n > 1").select("digest", "first"), "warc-firsts")
    rows = rows.join(firsts, "digest", "left")
    again = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(c.cast("string")), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"),
                    _lines(("Content-Type", "text/html; charset=utf-8"),
                           ("Content-Length", F.octet_length("payload").cast("string"))), F.lit(2 * BREAK))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    head = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", name(F.col("id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)), ("WARC-Refers-To", F.when(again, name(F.col("first")))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(block).cast("string")))
    return rows.select(F.concat(F.lit(f"WARC/1.1{BREAK}"), head, F.lit(2 * BREAK), block).alias("record"))


def write_archives(pages: DataFrame, path: str, compression: str = "none", **columns: str) -> None:
    """Write the pages' records into archive files in the new folder path.

    Spark's text writer ends each record with the two line breaks the format
    asks for, and moves files into place only when their task has succeeded.
    """
    (archive_records(pages, **columns).write.option("lineSep", 2 * BREAK).option("compression", compression)
     .text(path))


#: What Spark's connectors call stores that the archive reader knows by another name.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def reader_uri(path: str) -> str:
    """The path as the archive reader's file systems name it."""
    scheme, mark, rest = path.partition("://")
    return SCHEMES.get(scheme, scheme) + mark + rest


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds path, and the path within it.

    Credentials come from the environment or the machine's role.  HDFS needs the
    native client library libhdfs and the Hadoop jars in CLASSPATH.
    """
    return fs.FileSystem.from_uri(reader_uri(path))


class Files(InputPartition):
    """Archive files that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self._path, self._wanted = options["path"], {}
        self._payloads = options.get("payloads", "true").lower() != "false"

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality tests on header columns; hand back the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self._wanted[column] = self._wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = file_system(self._path)
        groups, size = [[]], 0
        for info in sorted(store.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda i: i.path):
            if info.type != fs.FileType.File or info.base_name[0] in "._" or not info.size:
                continue
            if groups[-1] and size + info.size > TASK_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(info.path)
            size += info.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = file_system(self._path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                packed = path.endswith(".gz")
                file = gzip.GzipFile(fileobj=raw) if packed else io.BufferedReader(raw, 1 << 20)
                yield from self._records(path, file)

    def _records(self, path: str, file) -> Iterator[tuple]:
        at = 0
        while line := file.readline():
            if not line.strip():
                at += len(line)
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path} has no WARC record at byte {at}")
            headers, used = _headers(file)
            start, size = at + len(line) + used, int(headers["content-length"])
            at_record, at = at, start + size
            record = {c: _value(c, headers.get(h)) for c, h in HEADERS.items()}
            if any(record[c] not in values for c, values in self._wanted.items()):
                file.seek(at)
                continue
            length, payload = size, None
            if headers.get("content-type", "").startswith("application/http"):
                file.readline()
                http, used = _headers(file)
                length = int(http.get("content-length", at - file.tell()))
            if self._payloads and record["record_type"] != "revisit":
                payload = file.read(at - file.tell())
            file.seek(at)
            yield (path, at_record, *record.values(), length, payload)


def _headers(file) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, by lower-case name, and how many bytes they took."""
    fields, used = {}, 0
    while line := file.readline():
        used += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, used


def _value(column: str, header: str | None) -> str | None:
    """A header as the column shows it: without brackets and the digest's prefix."""
    if header is None or column in ("record_type", "target_uri"):
        return header
    return header.removeprefix("sha1:") if column == "payload_digest" else header.strip("<>")


class WarcSource(DataSource):
    """spark.read.format("warc").load(folder); option payloads=false leaves all payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archive files under path."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def page_of(record_id: Column) -> Column:
    """The page id that a record id was made from."""
    return F.nullif(F.url_decode(F.substring(record_id, len("urn:page:") + 1, 1 << 30)), F.lit(""))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into archives and report what reading them back gives."""
    pages = read_table(spark, root, "pages")
    path = work_folder(spark, "warc")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    # A response's size and digest are taken from the payload that was read, not from its headers.
    return read_archives(spark, path).select(
        page_of(F.col("record_id")).cast(kind).alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type", page_of(F.col("refers_to")).cast(kind).alias("refers_to"))
