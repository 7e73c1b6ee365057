"""Write web pages as WARC archives and assemble the records of archives into one row per capture."""

from __future__ import annotations

import gzip
import io
import math
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.tables import folder, written

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes in one archive file, about, before compression, and in one batch of records that a task returns.
FILE_BYTES, BATCH_BYTES = 64 << 20, 8 << 20
#: Record types that stand for a capture.
CAPTURES = ("response", "revisit", "resource", "conversion")
RECORDS = "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, refers_to string, fields map<string, string>, payload binary"


def _record(kind: str, record_id: Column, date: str, headers: dict[str, Column | str], block: Column) -> Column:
    """One record without the two line ends that close it; headers with a null value are left out."""
    lines = {"WARC-Type": F.lit(kind), "WARC-Record-ID": record_id, "WARC-Date": F.lit(date), **headers, "Content-Length": F.octet_length(block).cast("string")}
    shown = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in lines.items()]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *shown), F.lit(END * 2), block)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, first_id`` of the pages whose payload a page with a smaller id holds."""
    sized = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = sized.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).filter("first_id < last_id")
    # Written first: the join then has no aggregate on either side and splits a payload that very many pages share.
    firsts = written(firsts.drop("last_id"), "payloads")
    return sized.join(firsts, "digest").filter("page_id > first_id").select("page_id", "first_id").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, date: str | None = None) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC 1.1 files into the new folder ``path``.

    Each page gives a response, a request and a metadata record; the last two
    name the first as concurrent. Of pages with equal payloads of ``least_bytes``
    or more, the one with the smallest id is stored, and the others become
    revisit records that refer to it. Null texts and addresses are empty. Pages
    with a null id are always stored. Rows that repeat an id must be copies;
    their records repeat too. ``date`` is the capture time, now if not given.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    rows = pages.join(_revisits(pages, least_bytes), "page_id", "left")
    # Pages without an id still need names for their records.
    rows = rows.withColumn("name", F.coalesce(F.col("page_id").cast("string"), F.uuid()))

    def named(kind: str, name: Column) -> Column:
        return F.concat(F.lit(f"<urn:page:{kind}:"), name, F.lit(">"))

    url = F.col("url")
    for sign in (" ", "\r", "\n"):
        url = F.replace(url, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    own, seen = named("response", F.col("name")), F.col("first_id").isNotNull()
    http = {"WARC-Target-URI": url}
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("html").cast("string"), F.lit(END * 2))
    digest = {"Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2("html", 256))}
    response = _record("response", own, date, http | digest, F.concat(head, "html"))
    revisit = _record("revisit", own, date, http | digest | {"WARC-Profile": PROFILE, "WARC-Refers-To": named("response", F.col("first_id").cast("string"))}, head)
    place = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)(.*)$", 2)
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)(.*)$", 1)
    asked = F.concat(F.lit("GET "), F.when(place == "", "/").otherwise(place), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END * 2))
    request = _record("request", named("request", F.col("name")), date, http | {"Content-Type": "application/http;msgtype=request", "WARC-Concurrent-To": own}, asked)
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(END)), F.lit(""))
    metadata = _record("metadata", named("metadata", F.col("name")), date, http | {"Content-Type": "application/warc-fields", "WARC-Concurrent-To": own}, about)
    records = rows.select(F.explode(F.array(F.when(seen, revisit).otherwise(response), request, metadata)).alias("value"))
    # The separator of the text format is what closes a record.
    records.write.option("maxRecordsPerFile", 3 * math.ceil(FILE_BYTES / (mean + 1))).text(path, compression="gzip", lineSep=END * 2)


def _headers(stream: io.BufferedIOBase) -> list[tuple[str, str]]:
    """Header lines up to the empty one; names in lower case."""
    out: list[tuple[str, str]] = []
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t" and out:
            out[-1] = (out[-1][0], f"{out[-1][1]} {text.strip()}")
        else:
            name, _, value = text.partition(":")
            out.append((name.strip().lower(), value.strip()))
    return out


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped or not, with the columns of :func:`read_archives`."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data))) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = _headers(stream)
        first = dict(reversed(headers))
        block = stream.read(size := int(first["content-length"]))
        if len(block) < size:
            raise ValueError(f"the archive ends within record {first.get('warc-record-id')}")
        kind, fields = first.get("content-type", ""), []
        if kind.startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        elif kind.startswith("application/warc-fields"):
            fields = _headers(io.BytesIO(block))
        yield {
            "record_id": first.get("warc-record-id"),
            "record_type": first.get("warc-type"),
            "target_uri": first.get("warc-target-uri"),
            "date": first.get("warc-date"),
            "concurrent_to": [value for name, value in headers if name == "warc-concurrent-to"],
            "refers_to": first.get("warc-refers-to"),
            "fields": list(dict(fields).items()),
            "payload": block,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in a folder: ids, type, address, links, ``fields`` of metadata, and ``payload``.

    The payload is what follows the HTTP header, or the whole block of other
    records. A task holds one file at a time and returns its records in small
    batches. A file that is cut short or is no archive raises an error; an
    empty file has no records.
    """
    names = [c.split(" ")[0] for c in RECORDS.replace("map<string, string>", "map").split(", ")]
    texts = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
    schema = pa.schema(list(zip(names, texts, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in parse_records(content.as_py()):
                    held.append(record)
                    size += len(record["payload"]) + 1000
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    ship_package()
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture``, ``request`` and a list ``metadata``, each with all columns of its record.

    A capture is a response, revisit, resource or conversion record. Requests
    and metadata belong to it if one of the two names the other as concurrent,
    or if they are linked like that to a record that belongs to it. Of several
    requests the one with the smallest id counts. Records that repeat an id
    count once. Captures without a request or metadata have a null or an empty
    list there; records linked to no capture are left out.

    ``records`` is read several times, and all its columns travel: derive what
    is needed from payloads and write the table before.
    """
    row = F.struct(*records.columns)
    heads = records.filter(F.col("record_type").isin(*CAPTURES)).select("record_id", row.alias("capture")).dropDuplicates(["record_id"])
    ids = heads.select(F.col("record_id").alias("b"), F.col("record_id").alias("head"))
    named = records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    links = named.unionByName(named.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = links.join(ids, "b").select("a", "head", F.lit(1).alias("steps"))
    far = links.join(near.select(F.col("a").alias("b"), "head"), "b").select("a", "head", F.lit(2).alias("steps"))
    homes = near.unionByName(far).groupBy(F.col("a").alias("record_id")).agg(F.min(F.struct("steps", "head"))["head"].alias("head"))
    others = records.filter(F.col("record_type").isin("request", "metadata")).dropDuplicates(["record_id"])
    others = others.select("record_id", "record_type", row.alias("record")).join(homes, "record_id").groupBy(F.col("head").alias("record_id")).agg(
        F.min_by("record", F.when(F.col("record_type") == "request", F.col("record_id"))).alias("request"),
        F.collect_list(F.when(F.col("record_type") == "metadata", F.col("record"))).alias("metadata"),
    )
    return heads.join(others, "record_id", "left").select("capture", "request", F.coalesce("metadata", F.array()).alias("metadata"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table as WARC archives, read them back and say how each page is stored."""
    path = folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    digest = F.when(F.col("record_type") == "response", F.unhex(F.sha2("payload", 256)))
    records = read_archives(spark, path).withColumn("bytes", F.octet_length("payload").cast("long")).withColumn("digest", digest)
    captures = assemble_captures(written(records.drop("payload", "target_uri", "date"), "records"))
    own = [f"capture.{c}" for c in ("record_id", "record_type", "refers_to", "bytes", "digest")]
    pages = written(captures.select(*own, F.get("metadata", F.lit(0))["fields"]["page-id"].cast("long").alias("page_id")), "captures")
    stored = pages.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.struct("page_id", "bytes", "digest").alias("first"))
    rows = pages.select("page_id", "record_type", "refers_to", "bytes", "digest").join(stored, "refers_to", "left")
    return rows.select(
        "page_id",
        F.coalesce("first.bytes", "bytes").alias("payload_bytes"),
        F.lower(F.hex(F.coalesce("first.digest", "digest"))).alias("payload_digest"),
        "record_type",
        F.col("first.page_id").alias("refers_to"),
    )
