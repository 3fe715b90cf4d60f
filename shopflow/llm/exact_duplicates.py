"""Documents with equal texts, found by naming blocks of text.

A text is cut into blocks of fixed length. The distinct blocks are sorted and
numbered, so equal blocks have equal numbers and different ones never do. Then
neighbouring numbers are joined in pairs and the distinct pairs numbered in the
same way, over and over, until each document has one number. Texts are compared
by what they contain, never by a digest that two of them could share.

Most blocks of a corpus occur once, and their documents can have no copy. A
count of 64-bit block hashes, aggregated before it is shuffled, takes those out
first: a hash that occurs once is certain to belong to a block that does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import cut_lineage

BLOCK_CHARACTERS = 2048
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def blocks_of(text: Column, size: int = BLOCK_CHARACTERS) -> Column:
    """The text in pieces of ``size`` characters; an empty text has one. It is cut in
    one pass, so the time grows with its length."""
    return F.when(F.length(text) <= size, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), 0))


def _numbered(symbols: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``name``: the same number for rows with equal ``columns``, rising
    with their order by hash and content. Ranges are split by hash alone, so the
    sample that Spark takes for this holds no text. The numbers are stored
    before they are used."""
    hashed = F.xxhash64(*columns)
    distinct = symbols.select(*columns).distinct().repartitionByRange(hashed).sortWithinPartitions(hashed, *columns)
    return cut_lineage(distinct.withColumn("name", F.monotonically_increasing_id()))


def name_texts(texts: DataFrame) -> DataFrame:
    """``row``, ``depth`` and ``name`` for rows of ``row`` and ``blocks``:
    two rows have equal depth and name exactly when their blocks are equal."""
    symbols = texts.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("at", "block"))
    symbols = cut_lineage(symbols.join(_numbered(symbols, ["block"]), "block").select("row", "left", "at", "name"))
    depth = 0
    named = symbols.where("left = 1").select("row", F.lit(depth).alias("depth"), "name")
    while not (symbols := symbols.where("left > 1")).isEmpty():
        depth += 1
        side = lambda k: F.coalesce(F.max(F.when(F.col("at") % 2 == k, F.col("name"))), F.lit(-1))
        pairs = cut_lineage(symbols.groupBy("row", "left", F.floor(F.col("at") / 2).alias("at"))
                            .agg(side(0).alias("first"), side(1).alias("second")))
        symbols = cut_lineage(pairs.join(_numbered(pairs, ["first", "second"]), ["first", "second"])
                              .select("row", F.ceil(F.col("left") / 2).alias("left"), "at", "name"))
        named = named.unionByName(symbols.where("left = 1").select("row", F.lit(depth).alias("depth"), "name"))
    return named


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the least id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after each run of white space
    becomes one space; the digest is that of the changed text. A NULL text
    counts as empty. Of rows that repeat the least id one is kept, and rows
    without an id are kept only if no equal text has one. Other columns of
    ``documents`` are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    texts = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    texts = texts.select("id", "text", F.coalesce("id", F.lit(0)).alias("known"), F.xxhash64("text").alias("hash"))
    hashes = texts.select("known", "hash", F.explode(F.transform(blocks_of(F.col("text")), lambda b: F.xxhash64(b))).alias("block"))
    unlike = (hashes.groupBy("block").agg(F.count("*").alias("n"), F.min("known").alias("known"), F.min("hash").alias("hash"))
              .where("n = 1").select("known", "hash", F.lit(True).alias("unlike")).distinct())
    rows = cut_lineage(texts.join(unlike, ["known", "hash"], "left").select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"),
        F.when(F.col("unlike").isNull(), blocks_of(F.col("text"))).alias("blocks")))

    named = name_texts(rows.where("blocks is not null")).join(rows.select("row", "id"), "row")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    groups = named.groupBy("depth", "name").agg(first.alias("first"), F.count("*").alias("group_size"))
    found = named.join(groups, ["depth", "name"]).select(
        "row", F.col("first.id").alias("keep_id"), "group_size", (F.col("first.row") == F.col("row")).alias("kept"))
    return rows.select("row", "id", "text_sha256").join(found, "row", "left").select(
        F.col("id").alias(id_col), F.when(F.col("kept").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), F.coalesce("kept", F.lit(True)).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
