"""Removal of lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by document and position. Each range is then
read in order, so the first document of a line is the first one met. A line that a large
share of all documents hold spans many ranges instead of filling one task. The result is a
small bitmap of dropped lines per document; texts are never shuffled by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import document_texts, durable

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS = 64


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() also changes letters beyond ASCII; translate() does not, but is slower.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_hash, dropped): the lines each document loses, 64 to a long.

    A line goes if its key has at least `min_chars` code points and a smaller doc_id holds
    the same key. Bit i of word w stands for line 64 w + i. Documents that lose nothing
    have no row. A null or empty text is one empty line. Rows without a doc_id neither
    lose lines nor count as holders. Repeated rows of a document count once.
    """
    spark = docs.sparkSession
    texts = document_texts(docs).where(F.col("doc_id").isNotNull())
    lines = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    keyed = lines.select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    # Two differently seeded 64-bit hashes: equal pairs are equal lines.
    hashed = keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"), "doc_id", "text_hash", "pos")

    order = ["h1", "h2", "doc_id", "text_hash", "pos"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = durable(
        durable(hashed)
        .repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("range_id", F.spark_partition_id())
    )
    # A range boundary cuts through at most one line's occurrences, so fewer lines than
    # ranges reach over a boundary: a table that is safe to broadcast.
    per_range = ranged.groupBy("h1", "h2", "range_id").agg(F.min("doc_id").alias("first"))
    spanning = per_range.groupBy("h1", "h2").agg(F.min("first").alias("first_of_all"), F.count("*").alias("n")).where("n > 1").drop("n")
    in_range = Window.partitionBy("range_id", "h1", "h2")
    late = (
        ranged.withColumn("first", F.min("doc_id").over(in_range))
        .join(F.broadcast(spanning), ["h1", "h2"], "left")
        .where(F.col("doc_id") > F.coalesce("first_of_all", "first"))
    )
    words = late.groupBy("doc_id", "text_hash", F.floor(F.col("pos") / BITS).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % BITS).cast("int"))).alias("bits")
    )
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return words.groupBy("doc_id", "text_hash").agg(by_word.alias("by_word"), F.max("word").alias("last")).select(
        "doc_id",
        "text_hash",
        F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.try_element_at("by_word", w), F.lit(0).cast("long"))).alias("dropped"),
    )


def with_kept_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(row, lines, kept): each input row as a struct, its lines, and those that stay."""
    bitmaps = dropped_line_bitmaps(docs, min_chars).alias("b")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select("row", F.xxhash64(text).alias("text_hash"))
    joined = rows.alias("d").join(
        bitmaps.hint("shuffle_hash"),
        (F.col("d.row.doc_id").cast("long") == F.col("b.doc_id")) & (F.col("d.text_hash") == F.col("b.text_hash")),
        "left",
    )

    def stays(_line: Column, i: Column) -> Column:
        word = F.get("dropped", F.floor(i / BITS).cast("int"))
        return F.coalesce(F.call_function("getbit", word, (i % BITS).cast("int")), F.lit(0)) == 0

    lines = joined.select("row", "dropped", _lines(text).alias("lines"))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    return lines.select("row", "lines", kept.alias("kept"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """`docs` with the kept lines as `text`, and `n_chars`, if present, counted anew.

    Every row stays, even one that loses all its lines. A null text stays null.
    """
    new_text = F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n"))
    changed = {"text": new_text.alias("text"), "n_chars": F.coalesce(F.char_length(new_text), F.lit(0)).cast("long").alias("n_chars")}
    columns = [changed.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns]
    return with_kept_lines(docs, min_chars).select(*columns)


def line_report(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of each row; the hash is of the kept text."""
    n_lines = F.size("lines").cast("long")
    return with_kept_lines(docs.select("doc_id", "text"), min_chars).select(
        F.col("row.doc_id").alias("doc_id"),
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept")).alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
