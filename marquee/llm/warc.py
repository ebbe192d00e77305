"""Web archives (WARC 1.1) in which a payload is stored once.

Headers are shuffled by payload digest, never the payloads. Each digest's record with the
smallest id stays a response; the others become revisit records that name it. Spark's text
writer lays the records down, one after another, with fresh headers, so the archives can go to
any file system that Spark writes to.

Every record starts with the id of its archive, a random one that no payload can hold. So Spark's
text reader can split archives of any size at their records, and no task reads a whole one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import saved

#: Payloads below this size are always stored: a revisit record would take as much room.
LEAST_BYTES = 100

_CRLF = "\r\n"
_START = f"WARC/1.1{_CRLF}WARC-Warcinfo-ID: "
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``page_id``, ``payload_digest`` and ``refers_to`` of the records that revisit an earlier response.

    ``headers`` has ``page_id``, ``payload_digest`` and ``payload_bytes``. Of equal payloads the
    one with the smallest id is the response, so records that share that id all stay responses.
    Records without an id are never revisits."""
    large = headers.filter((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    originals = (
        large.groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .filter("last > refers_to")
        .drop("last")
    )
    return large.join(originals, "payload_digest").filter("page_id > refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES, date: str = "2025-07-01T00:00:00Z") -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    A null ``html`` is an empty payload, a null ``url`` an empty one; blanks in a url are
    percent-encoded, as a header line must not break. ``date`` is when the pages were fetched."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digest = F.sha2(html.cast("binary"), 256).alias("payload_digest")
    size = F.octet_length(html).cast("long").alias("payload_bytes")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    revisits = saved(resolve_revisits(pages.select("page_id", digest, size), least_bytes), "revisits")

    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(_CRLF),
    )
    url = F.coalesce(F.col("url"), F.lit(""))
    for blank, code in ((" ", "%20"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")):
        url = F.replace(url, F.lit(blank), F.lit(code))
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"{_START}<urn:uuid:{uuid.uuid4()}>{_CRLF}"),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha-256:"), F.col("payload_digest"))),
        F.when(is_revisit, F.concat(line("WARC-Profile", F.lit(_PROFILE)), line("WARC-Refers-To", page("refers_to")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_CRLF),
        block,
    )
    # Of rows that share an id, only those with the same payload are revisits.
    resolved = pages.select("*", digest, size).join(revisits, ["page_id", "payload_digest"], "left")
    resolved.select(record.alias("value")).write.option("lineSep", _CRLF * 2).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives that one call of :func:`write_archives` put into ``path``.

    ``payload`` is null where a revisit leaves it out. The digest of a stored payload is taken from the
    payload itself, never from the header."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    first = spark.read.text(path).filter(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    if first is None:
        return spark.createDataFrame([], schema)
    start = f"WARC/1.1{_CRLF}{first.value}{_CRLF}"
    rows = spark.read.option("lineSep", _CRLF * 2 + start).text(path)
    rows = rows.withColumn("http_at", F.locate(_CRLF * 2, F.col("value")) + 4)
    rows = rows.withColumn("head", F.substring("value", F.lit(1), F.col("http_at")))
    rows = rows.withColumn("http", F.substring("value", F.col("http_at"), F.lit(2**31 - 1)))
    rows = rows.withColumn("http_head", F.substring_index("http", _CRLF * 2, 1))

    def header(name: str, within: str = "head", value: str = "(.*?)") -> Column:
        return F.regexp_extract(within, f"(?:^|\\n){name}: {value}\\r?(?:\\n|$)", 1)

    number = lambda name: header(name, value="<urn:page:(.*)>").try_cast("long")
    size = header("Content-Length", "http_head").cast("long")
    # The last record of a file is followed by an empty line, which isn't part of the payload.
    stored = F.substring(F.substring("http", F.length("http_head") + 5, F.lit(2**31 - 1)).cast("binary"), F.lit(1), size.cast("int"))
    payload = F.when(header("WARC-Type") == "response", stored)
    return rows.select(
        number("WARC-Record-ID").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        F.coalesce(F.octet_length(payload).cast("long"), size).alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), header("WARC-Payload-Digest", value="sha-256:(.*?)")).alias("payload_digest"),
        payload.alias("payload"),
    )
