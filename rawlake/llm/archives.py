"""Write pages to WARC archives in which repeated payloads are stored once.

Only short headers (id and payload digest) are grouped to find repeats. The
page with the smallest id keeps its payload as a response record; the others
become revisit records that refer to it. Reading resolves revisits by joining
them to the responses they name.

Archives are written by Spark's text writer, since a WARC record is text that
ends with two line breaks; so they can go to any storage Spark writes to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.llm.saved import saved
from rawlake.session import new_run_folder

LINE = "\r\n"
RECORD_END = LINE * 2
# Shorter payloads are stored again: a revisit record would hardly be smaller.
SHORTEST_SHARED = 100
RECORDS_PER_FILE = 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"


def _record_id(page):
    return F.concat(F.lit(f"<{RECORD}"), page.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write one WARC record per row of ``pages`` to files under the new folder ``path``.

    A null payload counts as empty. Payloads of 100 bytes and more that occur
    again become revisits of the page with the smallest id. Of repeated rows
    with that id each is a response. A null or blank url is replaced by the
    record's own id; white space in urls is escaped. Other columns are ignored.
    An empty table writes no record.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    page = pages.select(F.col(id_col).alias("id"), F.trim(F.col(url_col)).alias("url"), payload.alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    shared = saved(page.where(F.octet_length("payload") >= SHORTEST_SHARED).groupBy("digest")
                   .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                   .where("copies > 1").select("digest", "first"), "shared-payloads")

    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    uri = F.when(F.length("url") > 0, F.regexp_replace("url", r"[\s\p{Cntrl}]+", "%20")).otherwise(
        F.concat(F.lit(RECORD), F.col("id").cast("string")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    header = F.concat_ws(
        LINE, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                      "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: "), _record_id(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    records = (page.join(shared, "digest", "left").withColumn("block", block)
               .select(F.concat(header, F.lit(RECORD_END), F.col("block")).alias("value")))
    (records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of each record of an archive; lengths tell where records end."""
    place = 0
    while place < len(content):
        end = content.index(b"\r\n\r\n", place)
        lines = content[place:end].decode("utf-8").split(LINE)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {place}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = end + len(RECORD_END)
        stop = start + int(fields["Content-Length"])
        if content[stop:stop + len(RECORD_END)] != RECORD_END.encode():
            raise ValueError(f"the record at byte {place} is cut short")
        yield fields, content[content.index(b"\r\n\r\n", start, stop) + len(RECORD_END):stop]
        place = stop + len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: id, url, record_type, digest, refers_to, payload_bytes, payload.

    A revisit's payload is null until resolve_revisits(). A response whose
    payload does not match its digest fails the read.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "url", "record_type", "digest", "refers_to", "payload"]
        for batch in batches:
            for content in batch.column("content"):
                out = []
                for fields, payload in parse_records(content.as_py()):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    whole = fields["WARC-Type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    page, first = (fields[name].strip("<>").removeprefix(RECORD) if name in fields else None
                                   for name in ("WARC-Record-ID", "WARC-Refers-To"))
                    out.append((page, fields["WARC-Target-URI"], fields["WARC-Type"], digest, first,
                                payload if whole else None))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(column, pa.string()) for column in list(zip(*out))[:5]),
                         pa.array([row[5] for row in out], pa.binary())], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "id string, url string, record_type string, digest string, "
                                   "refers_to string, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with each revisit's payload taken from the response it refers to."""
    originals = (records.where("record_type = 'response'").dropDuplicates(["id"])
                 .select(F.col("id").alias("refers_to"), F.col("payload").alias("original")))
    return (records.join(originals, "refers_to", "left")
            .withColumn("payload", F.coalesce("payload", "original"))
            .select(*records.columns))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record and payload."""
    path = new_run_folder(spark, "archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archives(pages, path)
    # Only lengths travel to the revisits, not payloads.
    records = read_archives(spark, path).withColumn("payload", F.octet_length("payload").cast("long"))
    kind = pages.schema["page_id"].dataType
    return resolve_revisits(records).select(
        F.col("id").cast(kind).alias("page_id"), F.col("payload").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
