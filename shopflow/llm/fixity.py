"""Audits copies of web archives with hash trees.

Records of an archive are hashed one by one. Ranges of offsets of fixed size
are hashed over the records that begin in them, then wider ranges over those,
up to one root for each archive. Two replicas agree where their roots do. Where
they differ, only the ranges that differ are followed down, so what is compared
grows with the damage and not with the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.session import cut_lineage

# Bytes of the smallest range, and ranges that make up the next wider one, as
# powers of two.
RANGE_BITS, WIDER_BITS = 18, 4
ARCHIVE_RECORDS = 20_000


def archive_records(pages: DataFrame, archives: int) -> DataFrame:
    """Fetched pages as records of web archives (WARC 1.0): ``archive``,
    ``page_id`` and ``record``. A page without an address or a body has an
    empty one."""
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    archive = F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(archives))
    return pages.select(archive.alias("archive"), "page_id", record.alias("record"))


def digest(record: Column) -> Column:
    return F.sha2(record.cast("binary"), 256)


def record_hashes(records: DataFrame) -> DataFrame:
    """``length`` and ``digest`` in place of each ``record``, and its ``offset``.

    Records lie in their archive by ``page_id``, then by digest. They are hashed
    where they are read, so only digests are moved and sorted. Other columns stay.
    """
    hashed = records.withColumns({"length": F.octet_length("record").cast("long"), "digest": digest(F.col("record"))}).drop("record")
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _wider(nodes: DataFrame, bits: int) -> DataFrame:
    """The nodes that stand for the ranges of ``2 ** bits`` times as many."""
    own = F.array_sort(F.collect_list(F.struct("at", "digest")))
    text = F.array_join(F.transform(own, lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"])), "\n")
    return nodes.groupBy("archive", F.shiftright("at", bits).alias("up")).agg(F.sha2(text, 256).alias("digest")).withColumnRenamed("up", "at")


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    joined = a.alias("a").join(b.alias("b"), ["archive", "at"], "full")
    return joined.where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select("archive", "at")


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Where two replicas differ: ``archive``, ``offset``, ``fault`` (``changed``,
    or ``missing`` in ``right`` or ``left``), and length and digest on each side.

    Both are tables of ``record_hashes``. Rows without an archive or an offset
    are left out. Replicas that agree, or are both empty, give no row.
    """
    leaves = [cut_lineage(x.where("archive is not null and offset is not null").select("archive", "offset", "length", "digest")
                          .dropDuplicates(["archive", "offset", "digest"])) for x in (left, right)]
    last = max(x.agg(F.max("offset")).first()[0] or 0 for x in leaves)
    levels = [[cut_lineage(_wider(x.select("archive", F.col("offset").alias("at"), F.concat_ws("/", F.col("length").cast("string"), "digest").alias("digest")), RANGE_BITS))
               for x in leaves]]
    while last >> (RANGE_BITS + WIDER_BITS * (len(levels) - 1)):
        levels.append([cut_lineage(_wider(x, WIDER_BITS)) for x in levels[-1]])
    differing = cut_lineage(_differing(*levels[-1]))
    for level in reversed(levels[:-1]):
        inside = [x.join(differing.select("archive", F.col("at").alias("up")),
                         (x.archive == differing.archive) & (F.shiftright(x.at, WIDER_BITS) == F.col("up")), "left_semi") for x in level]
        differing = cut_lineage(_differing(*inside))
    a, b = (x.withColumn("at", F.shiftright("offset", RANGE_BITS)).join(differing, ["archive", "at"], "left_semi") for x in leaves)
    both = a.alias("a").join(b.alias("b"), ["archive", "offset"], "full").where(
        ~(F.col("a.digest").eqNullSafe(F.col("b.digest")) & F.col("a.length").eqNullSafe(F.col("b.length"))))
    fault = (F.when(F.col("b.digest").isNull(), "missing in right").when(F.col("a.digest").isNull(), "missing in left").otherwise("changed"))
    return both.select("archive", "offset", fault.alias("fault"), F.col("a.length").alias("left_length"), F.col("b.length").alias("right_length"),
                       F.col("a.digest").alias("left_digest"), F.col("b.digest").alias("right_digest"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``pages`` as archive records, about ``ARCHIVE_RECORDS`` in each."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return archive_records(pages, 1 + pages.count() // ARCHIVE_RECORDS)
