"""Web archives (WARC) without repeated payloads.

Only headers are shuffled to find repeats: each record's payload digest, size and id. Of the records with
one payload, one stays a full *response*; the others become *revisit* records that refer to it.
:func:`write_archives` then writes fresh headers for all, and payloads for the responses alone.

Archives are written by Spark's text writer, so they go to any storage Spark can write to and a lost
executor's files are never half visible. Records end with an empty line pair as the format asks. They are read
back as whole files and cut by their declared lengths, so payloads may hold anything. ``records_in_file`` bounds
the size of a file.

A null payload is empty, a null address is left out. Rows that repeat an id get a record each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.packing import whole_numbers

RECORD_ID = "urn:record:"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, the form archives use: five hexadecimal digits make four characters."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def resolved(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Mark each record as response or revisit and name the response it refers to.

    ``headers`` has ``id``, ``digest`` and ``size``. Of the records of one digest, at least
    ``min_bytes`` long, the one with the largest id is the response. The largest ids are found before the
    shuffle, so a payload that a third of all records share costs no more than others.
    """
    originals = headers.where(F.col("size") >= min_bytes).groupBy("digest", "size").agg(F.max("id").alias("original"))
    revisit = F.col("id") != F.col("original")
    return headers.join(originals, ["digest", "size"], "left").select(
        *headers.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"),
    )


def _record(date: str) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(HTTP), F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    address = F.regexp_replace(F.col("url"), r"[\x00-\x20]", "%20")
    profile = F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Profile", profile),
        line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, date: str, records_in_file: int = 5000) -> None:
    """Write one record for each row of ``pages`` (``id``, ``url``, ``payload``) to gzip-compressed archives in ``path``."""
    payload = F.coalesce(F.col("payload"), F.lit(""))
    rows = pages.select("id", "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": payload_digest(F.col("payload")), "size": F.octet_length("payload").cast("long")})
    marks = resolved(rows.select("id", "digest", "size")).select("id", "digest", "size", "record_type", "refers_to").distinct()
    marked = rows.withColumnRenamed("id", "row_id").join(
        marks.withColumnsRenamed({"digest": "d", "size": "s"}),
        F.col("row_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d")) & (F.col("size") == F.col("s")),
    )
    records = marked.select(_record(date).alias("value"))
    options = {"lineSep": END, "compression": "gzip", "maxRecordsPerFile": records_in_file}
    records.write.options(**options).text(path)


def _parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import zlib

    for frame in files:
        for content in frame["content"]:
            data, at, rows = zlib.decompress(content, 31), 0, []
            while at < len(data):
                split = data.index(b"\r\n\r\n", at)
                head = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
                end = split + 4 + int(head["Content-Length"])
                http, _, payload = data[split + 4 : end].partition(b"\r\n\r\n")
                own, original = (head.get(n, "<>")[1:-1].removeprefix(RECORD_ID) for n in ("WARC-Record-ID", "WARC-Refers-To"))
                size = int(http.rpartition(b"Content-Length: ")[2])
                kind = head["WARC-Type"]
                rows.append(
                    (
                        int(own) if own else None, head.get("WARC-Target-URI"), kind, int(original) if original else None,
                        size, head["WARC-Payload-Digest"].removeprefix("sha1:"), payload if kind == "response" else None,
                    )
                )
                at = end + len(END)
            out = pd.DataFrame(rows, columns=["id", "url", "record_type", "refers_to", "size", "digest", "payload"])
            yield out.assign(id=whole_numbers(r[0] for r in rows), refers_to=whole_numbers(r[3] for r in rows))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "id long, url string, record_type string, refers_to long, size long, digest string, payload binary"
    return files.mapInPandas(_parse, schema)
