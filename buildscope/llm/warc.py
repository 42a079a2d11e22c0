"""Web pages as WARC archives that any record can be read from by itself.

Spark writes text files as one gzip stream each, so a record in the middle can only be
reached by inflating all before it.  The normaliser inflates every such file once,
as a stream, and writes each record again as a gzip member of its own.  An index table
beside the new files says where each member lies.  A payload that several pages share
is stored once; the other pages get short records that refer to it.

Files are reached through Arrow's file systems, so the folders must be local to all
machines (shared) or lie in a store that Arrow knows, such as HDFS or S3.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus, small_or_shuffled, stored
from buildscope.plans.store import write_result
from buildscope.session import new_work_dir

#: Smaller payloads are always stored whole, as a reference would save little.
MIN_SHARED_BYTES = 1000
LINE = "\r\n"
#: Compression level of the members.
LEVEL = 6

_INDEX = "archive string, offset long, length long, record_id string, record_type string"
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def _record(page_id: Column, url: Column, html: Column, digest: Column, original: Column, date: str) -> Column:
    """A page's WARC record without the empty lines at its end."""
    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    web = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                   F.octet_length(html).cast("string"), F.lit(LINE * 2))
    block = F.when(original.isNull(), F.concat(web, html)).otherwise(web)
    address = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.when(original.isNull(), F.lit("WARC-Type: response")).otherwise(F.lit("WARC-Type: revisit")),
        F.concat(F.lit("WARC-Record-ID: "), urn(page_id)), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address), F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(original.isNotNull(), F.concat(F.lit("WARC-Refers-To: "), urn(original))),
        F.when(original.isNotNull(), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *fields), F.lit(LINE * 2), block)  # nulls are left out


def write_archives(pages: DataFrame, path: str, date: str = "2024-04-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages(page_id, url, html)``, each file as one gzip stream.

    Of pages with equal payloads of MIN_SHARED_BYTES or more, the one with the largest
    page_id is stored as a response and the others as revisits of it.  A null html is an
    empty payload.  Rows without a page_id are always responses.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html.cast("binary"))
    large = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", digest.alias("shared_digest"))
    originals = stored(large.groupBy("shared_digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    rows = pages.select("page_id", "url", html.alias("html"), digest.alias("digest"))
    joined = rows.join(small_or_shuffled(originals), F.col("digest") == F.col("shared_digest"), "left")
    original = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    (joined.select(_record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), original, date))
     .write.option("compression", "gzip").option("lineSep", LINE * 2).text(path))


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub("^file:/*", "/", path)  # Hadoop writes file:/folder
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def read_record(stream) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record of an inflated archive: its whole bytes, header fields and block; None at the end."""
    head = [stream.readline()]
    if not head[0]:
        return None
    while head[-1].strip():
        head.append(stream.readline())
        if not head[-1]:
            raise ValueError("the archive ends inside a record's header")
    fields = {}
    for line in head[1:-1]:
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    size = int(fields["content-length"])
    block = stream.read(size)
    end = stream.read(2 * len(LINE))
    if len(block) < size or end != LINE.encode() * 2:
        raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
    return b"".join([*head, block, end]), fields, block


def _normaliser(target: str):
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                # a name of its own for each attempt; the index only names finished ones
                archive = f"{target}/{uuid.uuid4().hex}.warc.gz"
                system, place = _locate(archive)
                system.create_dir(place.rpartition("/")[0])
                origin, file = _locate(source)
                rows, offset = [], 0
                with (origin.open_input_stream(file, compression=None) as packed, gzip.GzipFile(fileobj=packed) as flat,
                      system.open_output_stream(place, compression=None) as out):
                    while record := read_record(flat):
                        member = zlib.compress(record[0], LEVEL, wbits=31)
                        out.write(member)
                        rows.append({"archive": archive, "offset": offset, "length": len(member),
                                     "record_id": record[1].get("warc-record-id"),
                                     "record_type": record[1].get("warc-type")})
                        offset += len(member)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)
    return normalise


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the gzipped archives in ``source`` again under ``target``, one gzip member for each record.

    Returns the index, which is also written to ``<target>/index``: archive, offset and
    length of each member in bytes, record_id and record_type.  A file is inflated once,
    as a stream, and no more than one record of it is held in memory.
    """
    files = spark.read.format("binaryFile").load(source).select("path")
    index = files.repartition(max(files.count(), 1)).mapInArrow(_normaliser(target.rstrip("/")), _INDEX)
    return write_result(spark, index, "archive-index", f"{target.rstrip('/')}/index")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (column.split() for column in _RECORD.split(", "))])
    for batch in batches:
        rows, held = [], 0
        for member in batch.to_pylist():
            if member["archive"] != name:
                name = member["archive"]
                system, place = _locate(name)
                file = system.open_input_file(place)
            with gzip.GzipFile(fileobj=pa.BufferReader(file.read_at(member["length"], member["offset"]))) as flat:
                _, fields, block = read_record(flat)
            head, _, payload = block.partition(LINE.encode() * 2)
            size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            whole = fields["warc-type"] != "revisit"
            rows.append({
                "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "payload_bytes": len(payload) if whole else int(size[1]) if size else None,
                "payload": payload if whole else None})
            held += len(payload)
            if held > 1 << 24:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each inflated by itself from its place.

    Any selection of index rows will do.  payload is null for revisits; their
    payload_bytes is the size of the payload that they refer to.
    """
    ordered = index.select("archive", "offset", "length").repartitionByRange(
        "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(_fetch, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, and tell from the archives how each page is stored."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_corpus(spark, root, "pages"), f"{folder}/streams")
    records = read_records(normalise_archives(spark, f"{folder}/streams", f"{folder}/members"))

    def number(urn: str) -> Column:
        return F.regexp_extract(urn, r"(-?\d+)>$", 1).cast("long")

    digest = F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(
        F.substring_index("payload_digest", ":", -1))
    return records.select(number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                          "record_type", number("refers_to").alias("refers_to"))
