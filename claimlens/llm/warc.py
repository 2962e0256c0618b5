"""WARC archives with an index that is made first.

The index says, before anything is written, which archive holds each record,
at what offset and how long it is. The archives then follow the index, and
readers fetch selected records by sorted byte ranges, joining ranges that lie
close together into one read. Archives are WARC 1.1, each record a gzip member
of its own, one file for each folder ``archive=N``. A record's head is stored
in its member uncompressed, so its length follows from that of its payload.
"""

from __future__ import annotations

import gzip
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.work import written

#: Payloads shorter than this are always written; a record that points elsewhere would be longer.
MIN_REVISIT_BYTES = 100
#: Payload bytes of an archive, about, before compression.
ARCHIVE_BYTES = 64 << 20
#: Records with at most this many bytes between them are fetched by one read of at most READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
#: Bytes of records that one task fetches, about.
TASK_BYTES = 16 << 20
_BREAK, _END = "\r\n", "\r\n\r\n"
_GZIP = b"\x1f\x8b\x08" + bytes(6) + b"\xff"
#: A member of nothing. It follows records whose last byte isn't zero, those of 16 MB or more, as that byte ends each line.
_NOTHING = _GZIP + b"\x03" + bytes(9)
_STORED = 0xFFFF


def _clean(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\r\\n]+", " ")


def _deflated(body: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    return packer.compress(body) + packer.flush()


def member(head: bytes, body: bytes) -> bytes:
    """A gzip member of both, ``head`` in blocks that are not compressed; its last byte is always zero."""
    blocks = [head[k : k + _STORED] for k in range(0, len(head), _STORED)]
    stored = b"".join(struct.pack("<BHH", 0, len(b), len(b) ^ _STORED) + b for b in blocks)
    closing = struct.pack("<II", zlib.crc32(body, zlib.crc32(head)), (len(head) + len(body)) & 0xFFFFFFFF)
    return _GZIP + stored + _deflated(body) + closing + (_NOTHING if closing[-1] else b"")


def _member_length(head: Column, body: Column, deflated: Column) -> Column:
    """How long a member is, from the lengths of its head, its body, and the latter deflated."""
    closed = F.pmod(head + body, F.lit(1 << 32)) < 1 << 24
    return len(_GZIP) + head + 5 * F.ceil(head / _STORED) + deflated + 8 + F.when(closed, 0).otherwise(len(_NOTHING))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(_deflated(p.as_buffer().to_pybytes() + _END.encode())) for p in batch.column("payload")]
        yield batch.drop_columns(["payload"]).append_column("deflated", pa.array(sizes, pa.int64()))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of sorted rows. A row without a payload comes before those that it makes revisits, and has the end of their heads."""
    marked, revisit = None, b""
    for batch in batches:
        keys = list(zip(batch.column("page").to_pylist(), batch.column("digest").to_pylist()))
        places, members = [], []
        for k, (head, rest, payload) in enumerate(zip(*(batch.column(c) for c in ("head", "rest", "payload")))):
            if not payload.is_valid:
                marked, revisit = keys[k], rest.as_buffer().to_pybytes()
                continue
            again = keys[k] == marked
            closing = revisit if again else rest.as_buffer().to_pybytes()
            body = b"" if again else payload.as_buffer().to_pybytes()
            places.append(k)
            # The text writer ends each value with the zero byte that is left off here.
            members.append(member(head.as_buffer().to_pybytes() + closing, body + _END.encode())[:-1])
        kept = batch.select(["archive", "page", "digest", "url"]).take(pa.array(places, pa.int64()))
        yield kept.append_column("value", pa.array(members, pa.binary()))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes one record per row and returns the index: page, url, digest, archive, position, offset, length, kind.

    Of records with equal payloads of at least 100 bytes, that with the
    smallest page id is a ``response`` and the others ``revisit`` it, without a
    payload; rows repeated with that id are all responses. Shorter payloads
    are always written. Null payloads and URLs count as empty; rows with a null
    id are responses. Other columns are ignored; an empty table writes no archive.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page"), _clean(F.col(url_column)).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    narrow = rows.where((F.col("bytes") >= MIN_REVISIT_BYTES) & F.col("page").isNotNull()).select("page", "digest")
    first = narrow.groupBy("digest").agg(F.min("page").alias("refers_to"), F.max("page").alias("last")).where("last > refers_to").drop("last")
    again = narrow.join(first, "digest").where("page > refers_to").groupBy(F.col("page").alias("copy"), F.col("digest").alias("same")).agg(F.first("refers_to").alias("refers_to"))
    whole = F.col("refers_to").isNull()
    kind = F.when(whole, "response").otherwise("revisit")
    head = F.concat_ws(
        _BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")), F.concat(F.lit("X-Payload-Length: "), F.col("bytes")), F.lit("Content-Type: text/html"), F.lit(""),
    )
    # What differs between the two kinds stands last in a head.
    rest = F.concat_ws(
        _BREAK, F.concat(F.lit("WARC-Type: "), kind),
        F.when(~whole, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.concat(F.lit("Content-Length: "), F.when(whole, F.col("bytes")).otherwise(0), F.lit(_END)),
    )
    end = len(_END)
    size = _member_length(F.octet_length(head) + F.octet_length(rest), F.when(whole, F.col("bytes")).otherwise(0) + end, F.when(whole, F.col("deflated")).otherwise(len(_deflated(_END.encode()))))

    plain = rows.mapInArrow(_measured, "page long, url string, digest string, bytes long, deflated long")
    archives = 1 + (rows.agg(F.sum("bytes")).first()[0] or 0) // archive_bytes
    # Dealt by a hash of the page, so each archive is of about the same size whatever the ids.
    archive = F.pmod(F.xxhash64("page", "digest"), F.lit(archives))
    known = plain.join(again, (F.col("page") == F.col("copy")) & (F.col("digest") == F.col("same")), "left")
    order = Window.partitionBy("archive").orderBy("page", "digest", "url")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    index = known.select("page", "url", "digest", kind.alias("kind"), size.cast("long").alias("length"), archive.alias("archive"))
    index = written(index.withColumns({"position": F.row_number().over(order), "offset": F.coalesce(F.sum("length").over(before), F.lit(0))}), "index")

    # Revisits travel with the pages, as rows without a payload or URL, which sort first, so payloads are shuffled once.
    # Nothing after the shuffle may deal rows anew: an archive is one file, written by one task.
    marks = again.select(F.col("copy").alias("page"), F.col("same").alias("digest"), "refers_to")
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn("archive", archive).repartitionById(int(archives), F.col("archive").cast("int"))
    place = ["archive", "page", "digest", "url"]
    records = both.sortWithinPartitions(*place).select(*place, head.alias("head"), rest.alias("rest"), "payload")
    members = records.mapInArrow(_members, "archive long, page long, digest string, url string, value binary").sortWithinPartitions(*place)
    members.select(F.col("value").cast("string").alias("value"), "archive").write.partitionBy("archive").option("lineSep", "\0").text(path)
    return index


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """The archives below a folder: number, file and size."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(F.regexp_extract("path", "archive=(\\d+)", 1).cast("long").alias("archive"), F.col("path").alias("file"), F.col("length").alias("size"))


def read_ranges(selected: DataFrame, gap: int = GAP_BYTES, most: int = READ_BYTES) -> DataFrame:
    """Joins the byte ranges (file, offset, length) of selected records into reads: file, start, end and the records' ranges."""
    order = Window.partitionBy("file").orderBy("offset")
    cut = F.coalesce((F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(order) > gap) | (F.floor(F.col("offset") / most) > F.floor(F.lag("offset").over(order) / most)), F.lit(True))
    runs = selected.select("file", "offset", "length").withColumn("run", F.sum(cut.cast("int")).over(order))
    return runs.groupBy("file", "run").agg(F.min("offset").alias("start"), F.max(F.col("offset") + F.col("length")).alias("end"), F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    for batch in batches:
        for read in batch.to_pylist():
            where, name = fs.FileSystem.from_uri(read["file"])
            with where.open_input_file(name) as archive:
                body = archive.read_at(read["end"] - read["start"], read["start"])
            begins = [(r["offset"] - read["start"], r["length"]) for r in read["records"]]
            yield pa.RecordBatch.from_pylist([_record(gzip.decompress(body[a : a + n])) for a, n in begins], schema=_RECORD)


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("payload_length", pa.int64()), ("payload", pa.binary())])


def _record(raw: bytes) -> dict:
    head, _, rest = raw.partition(_END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split(_BREAK)[1:])
    page = lambda name: int(m[1]) if (m := re.search(r"page:(-?\d+)>", fields.get(name, ""))) else None
    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload_length": int(fields["X-Payload-Length"]), "payload": rest[: int(fields["Content-Length"])],
    }


def read_records(selected: DataFrame, path: str) -> DataFrame:
    """Reads selected rows of the index back from the archives: page_id, url, record_type, refers_to, digest, payload_length, payload."""
    located = selected.join(archive_files(selected.sparkSession, path).select("archive", "file"), "archive")
    schema = "page_id long, url string, record_type string, refers_to long, digest string, payload_length long, payload binary"
    # The ranges themselves are small, so the number of tasks is set by what they fetch.
    tasks = 1 + (selected.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return read_ranges(located).repartition(int(tasks), "file", "start").mapInArrow(_fetched, schema)
