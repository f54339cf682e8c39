"""Old web archives (ARC) turned into the WARC records that replace them.

An ARC file says in its first record which version its header lines follow: five fields a
record in version 1, ten in version 2, the last one the length of what comes next.  Each
record becomes a WARC record with an identifier, a time, a type and digests of its own.
Payloads that were captured before are stored once; later captures refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.llm.common import stored

#: Fields of a header line by version: URL, IP address, date and type come first, the length last.
FIELDS = {b"1": 5, b"2": 10}
SMALLEST = 100      # bytes that a payload needs for later captures to refer to it
_BATCH = 8 << 20    # bytes that go from Python to Spark at once, about
_GAP = "\r\n\r\n"
_RECORD = ("archive string, offset long, url string, ip string, date string, mime string, archive_date string, "
           "complete boolean, n_bytes long, digest string, head binary, payload binary")
_ENTRY = ("record_id string, record_type string, url string, date string, refers_to string, "
          "payload_digest string, head string, payload binary")


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head of a response, with the empty line that ends it, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at, len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    at, gap = min(ends, default=(len(block), 0))
    return block[:at + gap], block[at + gap:]


def arc_records(data: bytes) -> Iterator[tuple[int, list[bytes], bytes, bool]]:
    """(offset, header fields, block, whether it is complete) of each record in an ARC file.

    Fields are counted from the right, as old URLs may hold spaces.  Lines that are no
    header are skipped, so one wrong length doesn't lose the records after it.
    """
    at, fields = 0, FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].rstrip(b"\r")
        own = FIELDS[b"1"] if line.startswith(b"filedesc:") and line.count(b" ") == 4 else fields
        parts = line.rsplit(b" ", own - 1)
        if len(parts) == own and parts[-1].isdigit() and b":" in parts[0]:
            size = int(parts[-1])
            block = data[end + 1:end + 1 + size]
            if parts[0].startswith(b"filedesc:"):
                fields = FIELDS.get(block.split(b" ", 1)[0], FIELDS[b"1"])
            yield at, parts, block, len(block) == size
            end += size
        at = end + 1


def read_arc(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """All records of the ARC files in a folder, plain or gzipped; one task reads a file.

    Without ``bodies`` the heads and payloads are left out, not their sizes and digests.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
                            ("date", pa.string()), ("mime", pa.string()), ("archive_date", pa.string()),
                            ("complete", pa.bool_()), ("n_bytes", pa.int64()), ("digest", pa.string()),
                            ("head", pa.binary()), ("payload", pa.binary())])
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size, opened = [], 0, None
                for offset, parts, block, complete in arc_records(_unpacked(content.as_py())):
                    url, ip, date, mime = [p.decode("utf-8", "replace") for p in parts[:4]]
                    opened = date if url.startswith("filedesc:") else opened
                    head, payload = _split_http(block)
                    rows.append((name.as_py(), offset, url, ip, date, mime, opened, complete, len(payload),
                                 hashlib.sha256(payload).hexdigest(), *((head, payload) if bodies else (None, None))))
                    size += len(block)
                    if size > _BATCH or len(rows) >= 10_000:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1), "content")
    return files.mapInArrow(parse, _RECORD)


def _identifier(*parts: Column) -> Column:
    """A UUID made from where a record came from, the same in every run."""
    h = F.sha2(F.concat_ws("\n", *parts), 256)
    groups = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("8"), F.substring(h, 14, 3)),
              F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _warc_date(*dates: Column) -> Column:
    """The first of some ARC dates that is one (14 digits, or fewer with the time cut short)."""
    full = [F.rpad(d, 14, "0") for d in dates]
    return F.coalesce(*[F.when(F.try_to_timestamp(d, F.lit("yyyyMMddHHmmss")).isNotNull(), F.regexp_replace(
        d, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")) for d in full], F.lit("1970-01-01T00:00:00Z"))


def _look_up(rows: DataFrame, key: Column, own: Column, table: DataFrame, name: str) -> DataFrame:
    """``rows`` with the row of ``table`` (one for each value of column ``name``) that ``key`` names.

    Keys that more than a thousandth of the rows have are at most a thousand; theirs are
    broadcast.  Rows with such a key, or none, are dealt by their ``own`` value instead, which
    matches nothing.
    """
    keys = rows.select(key.alias(name)).where(F.col(name).isNotNull())
    hot = keys.groupBy(name).count().where(F.col("count") > keys.count() / 1000).select(name)
    values = [c for c in table.columns if c != name]
    frequent = table.join(F.broadcast(hot), name).select(F.col(name).alias("_hot"), F.struct(*values).alias("_often"))
    others = table.select(F.col(name).alias("_rare"), F.struct(*values).alias("_once"))
    spread = F.when(key.isNotNull() & F.col("_hot").isNull(), key).otherwise(F.concat(F.lit("no "), own))
    return (rows.join(F.broadcast(frequent), key == F.col("_hot"), "left").withColumn("_spread", spread)
            .join(others, F.col("_spread") == F.col("_rare"), "left")
            .select(*rows.columns, *[F.coalesce(f"_often.{c}", f"_once.{c}").alias(c) for c in values]))


def warc_records(spark: SparkSession, arc_path: str, order: Column | None = None) -> DataFrame:
    """(record): the bytes of one WARC record for each record of the ARC files in a folder.

    HTTP captures become ``response`` records, or ``revisit`` ones if the same payload of 100
    bytes or more was captured before; the earliest is the one with the least ``order`` (its
    date, if none is given; then its place).  The record that opens a file becomes its
    ``warcinfo``, anything else a ``resource``.  A record that is cut short is marked so.
    """
    def named(df: DataFrame) -> DataFrame:
        kind = F.when(F.col("url").startswith("filedesc:"), "warcinfo").when(
            F.col("url").rlike("^https?:") | (F.length("head") > 0), "response").otherwise("resource")
        return df.withColumn("kind", kind).withColumn("id", _identifier("archive", F.col("offset").cast("string"))
                                                      ).withColumn("at", _warc_date(F.col("date"), F.col("archive_date")))

    first_by = F.struct((order if order is not None else F.col("at")).alias("order"), "archive", "offset")
    records = named(read_arc(spark, arc_path))
    captures = named(read_arc(spark, arc_path, bodies=order is not None)).where(
        (F.col("kind") == "response") & (F.col("n_bytes") >= SMALLEST))
    first = stored(captures.groupBy("digest").agg(
        F.min_by(F.struct("id", "url", "at"), first_by).alias("f"), F.count("*").alias("n")).where("n > 1").select(
        "digest", F.col("f.id").alias("first_id"), F.col("f.url").alias("first_url"), F.col("f.at").alias("first_at")),
        "first-captures")
    repeatable = F.when((F.col("kind") == "response") & (F.col("n_bytes") >= SMALLEST), F.col("digest"))
    r = _look_up(records, repeatable, F.col("id"), first.withColumnRenamed("digest", "_digest"), "_digest")

    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("id"))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.length("head") > 0
    lines = {
        "WARC-Type": F.when(again, "revisit").otherwise(F.col("kind")),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.col("at"),
        "WARC-Target-URI": F.when(F.col("kind") != "warcinfo", F.col("url")),
        "WARC-Filename": F.when(F.col("kind") == "warcinfo", F.col("archive")),
        "WARC-IP-Address": F.when((F.col("kind") != "warcinfo") & F.col("ip").rlike("^[0-9a-fA-F.:]+$")
                                  & (F.col("ip") != "0.0.0.0"), F.col("ip")),
        "WARC-Payload-Digest": F.when(F.col("kind") != "warcinfo", F.concat(F.lit("sha256:"), "digest")),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(again, F.col("first_id")),
        "WARC-Refers-To-Target-URI": F.when(again, F.col("first_url")),
        "WARC-Refers-To-Date": F.when(again, F.col("first_at")),
        "WARC-Truncated": F.when(~F.col("complete"), "length"),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.length(block).cast("string"),
    }
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()])
    return r.select(F.concat(F.concat(head, F.lit(_GAP)).cast("binary"), block).alias("record"))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write WARC records to files in a new folder, as many as ``records`` has partitions.

    Spark's text writer puts the two empty lines that end a record after each one.
    """
    records.select(F.col("record").cast("string")).write.option("lineSep", _GAP).option(
        "compression", compression).text(path)


def _warc_entries(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields by lower-case name, block) of each record in a WARC file."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
                      if ": " in line)
        fields = {k.lower(): v for k, v in fields.items()}
        stop = end + 4 + int(fields.get("content-length", 0))
        yield fields, data[end + 4:stop]
        at = data.find(b"WARC/", stop)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder; ``payload_digest`` is the stated one."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "url", "date", "refers_to", "payload_digest", "head", "payload"]
        types = [pa.string()] * 7 + [pa.binary()]

        def table(rows: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in _warc_entries(_unpacked(content.as_py())):
                    head, payload = _split_http(block)
                    rows.append((*[fields.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-date",
                                                           "warc-refers-to", "warc-payload-digest")],
                                 head.decode("utf-8", "replace"), payload))
                    size += len(block)
                    if size > _BATCH or len(rows) >= 10_000:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _ENTRY)


def captures(records: DataFrame, key: Column) -> DataFrame:
    """(key, n_bytes, digest, record_type, refers_to) of each capture among WARC records.

    ``key`` names a capture, ``refers_to`` the one whose payload it repeats.  Sizes and
    digests are those of the whole payload; a revisit has them from the capture it refers to.
    """
    pages = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "record_type", "refers_to", key.alias("key"), F.length("payload").cast("long").alias("n_bytes"),
        F.sha2("payload", 256).alias("digest"))
    pages = stored(pages, "captures")
    repeated = pages.join(pages.select("refers_to").where("refers_to is not null").distinct().withColumnRenamed(
        "refers_to", "record_id"), "record_id", "left_semi")
    first = repeated.select(F.col("record_id").alias("_id"), F.col("key").alias("first_key"),
                            F.col("n_bytes").alias("first_bytes"), F.col("digest").alias("first_digest"))
    found = _look_up(pages, F.col("refers_to"), F.col("record_id"), first, "_id")
    return found.select("key", F.coalesce("first_bytes", "n_bytes").alias("n_bytes"),
                        F.coalesce("first_digest", "digest").alias("digest"), "record_type",
                        F.col("first_key").alias("refers_to"))
