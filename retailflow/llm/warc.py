"""Write web pages to WARC archives, read them back, and find damaged records by comparing replicas.

Every record knows its place: archive number and offset. Digests of the records form a
tree over ordered ranges of places. Two replicas are equal if their roots are. If not,
only ranges whose digests differ are followed down, so locating damage compares a few
branches and not all records.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.session import work_folder

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Room for the records of one archive, and the places in a lowest range. Both are powers of FAN_OUT.
ARCHIVE_BYTES = 1 << 32
RANGE_BYTES = 1 << 20
FAN_OUT = 16
#: Bytes of pages in an archive on average, far below its room. A task reads one archive as a whole.
USUAL_BYTES = 32 << 20
#: Places for each record that has none, so that about a thousand of them share a lowest range.
ROOM = 1 << 10


def records(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC records of `pages` (page_id, url, html): archive, place, record.

    Pages are dealt to archives of about 32 MB by a hash of their row, and lie in them in
    the order of their id. A null url or html is empty. Repeated rows give records of
    their own. `captured` is written as the date of all records, as pages have none.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    archives = 1 + (pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // USUAL_BYTES
    rows = pages.select("page_id", url.alias("url"), html.alias("html")).withColumn("archive", F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)))
    head = F.concat(
        F.lit(f"{VERSION}WARC-Type: response\r\nWARC-Date: {captured}\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), "url", F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length("html").cast("string"),
    )
    # The place is one of the headers and has a fixed width, so lengths are known before places.
    size = F.octet_length(head) + F.octet_length("html") + F.lit(len("\r\nX-Place: ") + 20 + 2 * len(RECORD_END))
    before = Window.partitionBy("archive").orderBy("page_id", "url", "html").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("archive") * ARCHIVE_BYTES + F.coalesce(F.sum("size").over(before), F.lit(0))
    return rows.withColumn("size", size).withColumn("place", place).select(
        "archive", "place", F.concat(head, F.lit("\r\nX-Place: "), F.lpad(F.col("place").cast("string"), 20, "0"), F.lit(RECORD_END), "html").alias("record")
    )


def copied(replica: DataFrame) -> DataFrame:
    """Records as `read` returns them, ready to be written again: archive, place, record. All need a place."""
    archive = F.floor(F.col("place") / ARCHIVE_BYTES)
    return replica.select(archive.alias("archive"), "place", F.concat(F.lit(VERSION), "record").alias("record"))


def write(rows: DataFrame, folder: str, together: bool = False) -> None:
    """Write records to one compressed file for each archive, in order of their places. No records give an empty folder.

    `together` says that no archive is spread over partitions, which holds for records that
    `read` returned. They are written where they are, without a shuffle and the disk it takes.
    """
    rows = rows if together else rows.repartition("archive")
    rows.sortWithinPartitions("archive", "place").select("archive", "record").write.partitionBy("archive").option(
        "lineSep", RECORD_END
    ).option("compression", "gzip").text(folder)


_START, _END = VERSION.encode(), RECORD_END.encode()
_LENGTH = re.compile(rb"\r\nContent-Length: ([0-9]{1,18})(?:\r\n|$)")
_PLACE = re.compile(rb"\r\nX-Place: ([0-9]{20})(?:\r\n|$)")


def split_records(archive: bytes) -> Iterator[tuple[int | None, bytes]]:
    """Place and content, without the version line, of each record of an archive.

    Records are as long as their headers say, whatever their pages hold. Where no record
    follows at that distance, the length is damaged, and the next start of a record ends it.
    """
    at = 0
    while at < len(archive):
        body = archive.find(_END, at)
        head = archive[at : body if body >= 0 else len(archive)]
        length, place = _LENGTH.search(head), _PLACE.search(head)
        end = body + len(_END) + int(length[1]) if length and body >= 0 else -1
        after = end + len(_END)
        if end < 0 or archive[end:after] != _END or not (after == len(archive) or archive.startswith(_START, after)):
            end = archive.find(_END + _START, at)
            end = end if end >= 0 else len(archive) - len(_END) * archive.endswith(_END)
            after = end + len(_END)
        yield int(place[1]) if place else None, archive[at:end].removeprefix(_START)
        at = after


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            content = content.as_py()
            found = split_records(gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content)
            while some := list(islice(found, 500)):
                places, records = zip(*some)
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array([r.decode(errors="replace") for r in records])], ["place", "record"])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives below a folder: place (null if its header is damaged) and record.

    Archives may be compressed or not. A folder without archives gives no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInArrow(_read_archives, "place long, record string")


def _digests(replica: DataFrame, name: str) -> DataFrame:
    """(place, digest) of all records, written to the shared checkpoint folder so that each is hashed once."""
    folder = work_folder(replica.sparkSession, name)
    replica.select("place", F.sha2(F.col("record").cast("binary"), 256).alias("digest")).write.parquet(folder)
    return replica.sparkSession.read.parquet(folder)


def _spread(digests: DataFrame, room: int) -> DataFrame:
    """The same digests; those without a place get one of `room` places below zero, the same for the same digest."""
    return digests.withColumn("place", F.coalesce("place", -1 - F.pmod(F.xxhash64("digest"), F.lit(room))))


def _parents(children: DataFrame, width: int) -> DataFrame:
    """One digest for each range of `width` places, over the ordered digests in it."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "digest")))
    joined = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["place"], c["digest"])), ",")
    start = F.floor(F.col("place") / width) * width
    return children.groupBy(start.alias("place")).agg(F.sha2(joined.cast("binary"), 256).alias("digest"))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Where two replicas (place, record) differ: archive, offset, status, left_digest, right_digest.

    Status is `changed`, `missing left` or `missing right`. Records without a place are
    compared by their content, so a record with a damaged header shows up twice:
    as missing at its place, and without a place. Records repeated in the same way in both are equal. Two empty replicas are equal.
    """
    sides = _digests(left, "left-digests"), _digests(right, "right-digests")
    widths, width = [], RANGE_BYTES
    last, without = zip(*(side.agg(F.max("place"), F.count_if(F.col("place").isNull())).first() for side in sides))
    room = ROOM * max(1, *without)
    top = max(room, *(place or 0 for place in last))
    levels = [tuple(_spread(side, room) for side in sides)]
    while True:
        levels.append(tuple(_parents(side, width).checkpoint() for side in levels[-1]))
        widths.append(width)
        if width > top:
            break
        width *= FAN_OUT

    def differing(level: int, within: DataFrame | None) -> DataFrame:
        sides = []
        for name, side in zip(("left", "right"), levels[level]):
            if within is not None:
                parent = F.floor(side["place"] / widths[level]) * widths[level]
                side = side.join(within.select(F.col("place").alias("parent")), parent.eqNullSafe(F.col("parent")), "left_semi")
            sides.append(side.select(F.col("place").alias(f"{name}_place"), F.col("digest").alias(f"{name}_digest")))
        same = F.col("left_place").eqNullSafe(F.col("right_place"))
        if level == 0:  # records without a place are only equal to one with the same content
            same &= (F.col("left_place") >= 0) | (F.col("left_digest") == F.col("right_digest"))
        both = sides[0].join(sides[1], same, "full").where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))
        return both.select(F.coalesce("left_place", "right_place").alias("place"), "left_digest", "right_digest")

    found = None
    for level in reversed(range(len(levels))):
        found = differing(level, found).checkpoint()
    status = F.when(F.col("left_digest").isNull(), "missing left").when(F.col("right_digest").isNull(), "missing right").otherwise("changed")
    return found.withColumn("place", F.when(F.col("place") >= 0, F.col("place"))).select(
        F.floor(F.col("place") / ARCHIVE_BYTES).alias("archive"), (F.col("place") % ARCHIVE_BYTES).alias("offset"),
        status.alias("status"), "left_digest", "right_digest",
    )
