"""WARC archives of web pages: a deterministic sharded writer and its reader.

Records are range-sorted by URL and id, so that a page's captures lie together. The order is cut
into shards at records that their own hash selects, so the cuts depend on the pages alone. A shard
rolls to a new file when the compressed size reaches a limit. Headers, digests and record ids are
made from the records alone too: the same pages give the same files, whatever the number of tasks. A file is written under a temporary name and renamed when
it is complete; the manifest, written last, names the files that count.

Of records with equal payloads of at least ``MIN_REVISIT`` bytes, the one with the largest
id is stored as a response and the others as revisits that refer to it.

Defined cases: a null payload is empty; a null URL is written as an empty one; a null id is
smaller than any other; rows that repeat the largest id of a group are all responses; an
empty table gives a manifest without files; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import stored
from txrisk.session import new_location

MIN_REVISIT = 1000
#: The largest table of repeated payloads that is sent to every task: about 30 MB.
BROADCAST_ROWS = 200_000
#: Archives are read by at most this many tasks at a time.
READERS = 20_000
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORD = "page_id {id}, url string, record_type string, refers_to {id}, payload_digest string, payload_bytes long, payload binary"
RECORD_IDS = uuid.uuid5(uuid.NAMESPACE_URL, "warc-record")
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html" + END
#: Payload bytes of an average shard, and about how many shards there are at most.
SHARD_BYTES, MAX_SHARDS = 8 << 20, 20_000


def header(row, date: str) -> bytes:
    """The WARC header of one record, whose values depend on the record alone."""
    name = lambda page, digest: f"<urn:uuid:{uuid.uuid5(RECORD_IDS, f'{page} {digest}')}>"
    fields = {
        "WARC-Type": "revisit" if row.is_revisit else "response",
        "WARC-Record-ID": name(row.page_id, row.digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row.url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{row.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": 0 if row.is_revisit else len(HTTP_HEAD) + len(row.payload),
        "X-Page-ID": "" if row.page_id is None else row.page_id,
        "X-Payload-Length": row.size,
    }
    if row.is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": name(row.leader, row.digest),
            "X-Refers-To-Page-ID": row.leader,
        }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


class RollingWriter:
    """Writes gzip members to files of about ``roll_bytes``; each appears when it is complete."""

    def __init__(self, folder: str, prefix: str, roll_bytes: int):
        self.fs, self.folder = pafs.FileSystem.from_uri(folder)
        self.prefix, self.roll_bytes, self.number, self.out = prefix, roll_bytes, 0, None

    def add(self, record: bytes) -> dict | None:
        """Append a record; the manifest row of the file that it filled, if any."""
        if self.out is None:
            self.name = f"{self.prefix}-{self.number:05d}.warc.gz"
            self.part = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.records, self.bytes, self.sha = self.fs.open_output_stream(self.part, compression=None), 0, 0, hashlib.sha256()
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.out.write(member)
        self.sha.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)
        return self.close() if self.bytes >= self.roll_bytes else None

    def close(self) -> dict | None:
        if self.out is None:
            return None
        self.out.close()
        self.fs.move(self.part, f"{self.folder}/{self.name}")
        self.out, self.number = None, self.number + 1
        return {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.sha.hexdigest()}


def place(url, page_id, digest) -> tuple:
    """A record's place in the order; nulls come first."""
    return url is not None, url, page_id is not None, page_id, digest


def with_shards(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``shard``: how many of the selected records lie at or before them."""
    n_bytes, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_shards = min(max(1, n_bytes // SHARD_BYTES), MAX_SHARDS)
    chosen = F.pmod(F.xxhash64(*order), F.lit(max(1, n_rows // n_shards))) == 0
    cuts = [] if n_shards == 1 else sorted(place(*r) for r in rows.where(chosen).select(*order).distinct().collect())
    shared = rows.sparkSession.sparkContext.broadcast(cuts)
    shard = F.udf(lambda *key: bisect_right(shared.value, place(*key)), "int", useArrow=True)
    return rows.withColumn("shard", shard(*order)).repartition(len(cuts) + 1, "shard")


def write_archives(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str,
    date: str = "1970-01-01T00:00:00Z", roll_bytes: int = 64 << 20,
) -> str:
    """Write every row of ``pages`` as a WARC record; returns the folder of files and manifest."""
    spark = pages.sparkSession
    folder = new_location(spark, "warc")
    spark.createDataFrame([], MANIFEST).write.parquet(f"{folder}/manifest")  # makes the folder on any store
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    leaders = (
        rows.where(F.col("size") >= MIN_REVISIT).groupBy("digest", "size")
        .agg(F.max("page_id").alias("leader"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    leaders = stored(leaders, "payload-leaders")
    few = leaders.count() <= BROADCAST_ROWS  # else payloads are shuffled once more, by digest
    marked = rows.join(F.broadcast(leaders) if few else leaders, ["digest", "size"], "left").withColumn(
        "is_revisit", F.col("leader").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("leader"))
    )
    lean = marked.withColumn("payload", F.when(~F.col("is_revisit"), F.col("payload")))
    order = ["url", "page_id", "digest"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, shard, done = None, None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.shard != shard:
                    done.append(writer.close() if writer else None)
                    writer, shard = RollingWriter(folder, f"pages-{row.shard:06d}", roll_bytes), row.shard
                done.append(writer.add(header(row, date) + (b"" if row.is_revisit else HTTP_HEAD + row.payload) + END))
        yield pd.DataFrame([x for x in [*done, writer.close() if writer else None] if x], columns=["file", "records", "bytes", "sha256"])

    sorted_rows = with_shards(lean, order).sortWithinPartitions("shard", *order)
    ids = F.col("page_id").cast("string"), F.col("leader").cast("string")
    sorted_rows.withColumns({"page_id": ids[0], "leader": ids[1]}).mapInPandas(write, MANIFEST).write.mode("append").parquet(f"{folder}/manifest")
    return folder


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and payload of each record of an archive, read a piece at a time."""
    member, data = zlib.decompressobj(31), bytearray()
    while chunk := stream.read(1 << 20):
        while chunk:
            data += member.decompress(chunk)
            chunk = member.unused_data
            if member.eof:
                head, _, body = bytes(data).partition(END)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield fields, body[: int(fields["Content-Length"])]
                member, data = zlib.decompressobj(31), bytearray()


def read_archives(spark, folder: str, id_type: str = "long") -> DataFrame:
    """One row per record of the archives that the manifest in ``folder`` names."""
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pafs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["file"]):
            rows, size = [], 0
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for fields, body in records(stream):
                    rows.append((
                        fields["X-Page-ID"] or None, fields["WARC-Target-URI"], fields["WARC-Type"],
                        fields.get("X-Refers-To-Page-ID"), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        int(fields["X-Payload-Length"]), body.partition(END)[2],
                    ))
                    size += len(body)
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    found = files.repartition(max(1, min(files.count(), READERS))).mapInPandas(read, RECORD.format(id="string"))
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
