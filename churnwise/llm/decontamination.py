"""Documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of
template words are joined by hash. A match counts if its slots are consistent: along one
alignment, each value of the item stands for one value of the document. So a question that
was copied with new parameters is found, and text that merely has the same shape is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import document_texts, durable

# Private-use characters: one marks units, the other joins the parts of a number.
UNIT, JOINT = "\ue000", "\ue001"

# What lies between words: ASCII punctuation and white space, and Unicode punctuation blocks.
BETWEEN = r"[\x00-/:-@\[-`{-\x7f\xa0-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u303f]+"

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres "
    "kilometer kilometers mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes "
    "ml cl l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years dollar dollars cent cents euro euros percent degrees"
).split()

# Up to so many benchmark windows (about 100 bytes each) are broadcast; more are shuffled.
BROADCAST_WINDOWS = 250_000


def words_of(text: Column) -> Column:
    """The words of a text as written. Numbers are one word each, apart from their unit."""
    numbers = F.regexp_replace(text, r"(?<=\d)[.,:/](?=\d)", JOINT)
    numbers = F.regexp_replace(numbers, r"(?<=\d)(?=\p{L})", " ")
    numbers = F.regexp_replace(numbers, rf"(?<=\d )(?=(?:{'|'.join(UNITS)})(?!\p{{L}}))", UNIT)
    return F.filter(F.split(F.when(text.rlike("[0-9]"), numbers).otherwise(text), BETWEEN), lambda w: w != "")


def _slot_type(word: Column) -> Column:
    """1 for a number, 2 for a unit, 3 for a capitalised word, null for a literal one."""
    first = F.substring(word, 1, 1)
    return F.when(first.between("0", "9"), 1).when(first == UNIT, 2).when((word != F.lower(word)) & (word != F.upper(word)), 3)


def keyed_windows(texts: DataFrame, key: str, kinds: list[tuple[int, bool]], longest: int) -> DataFrame:
    """(key, at, length, exact, hash, words, size): windows of the given kinds from every word on.

    A kind is a number of words and whether they are hashed as written, apart from case, or as
    a template. `words` has the `longest` words from there on, and `size` is the text's.
    """
    words = texts.select(key, words_of(F.col("text")).alias("all_words"))
    plain = F.transform("all_words", lambda w: F.xxhash64(F.lower(w)))
    shape = F.transform("all_words", lambda w: F.coalesce(_slot_type(w).cast("long"), F.xxhash64(F.lower(w))))
    hashed = words.select(key, "all_words", F.size("all_words").alias("size"), plain.alias("plain"), shape.alias("shape"))
    # No lambda from here to the join: in generated code, only windows that it keeps get their
    # words. The outer form spares a filter that would compute the words of each text twice.
    places = hashed.select("*", F.posexplode_outer("shape").alias("place", "first"))

    def one(length: int, exact: bool) -> Column:
        parts = [F.get("plain" if exact else "shape", F.col("place") + i) for i in range(length)]
        code = F.when(F.col("place") + length <= F.col("size"), F.xxhash64(F.lit(length), F.lit(exact), *parts))
        return F.struct(F.lit(length).alias("length"), F.lit(exact).alias("exact"), code.alias("hash"))

    at = F.col("place") + 1
    windows = places.select(key, "all_words", "size", at.alias("at"), F.inline(F.array(*[one(*k) for k in kinds])))
    return windows.where("hash IS NOT NULL").select(key, "at", "length", "exact", "hash", F.slice("all_words", F.col("at"), longest).alias("words"), "size")


def _words_covered(starts: Column, length: Column) -> Column:
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + length - 1)))))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 6, min_share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, share, same_values): documents that hold benchmark items.

    All windows of the items meet all windows of the documents; an item with fewer words than
    `window` is one window. Windows with too few literal words for a template are compared
    word for word, so items made of numbers and names are found as plain copies. `share` is the
    part of the item's words in common windows, of all its words or of those in templates,
    whichever is more, and at least `min_share`; `same_values` tells a plain copy from one with
    changed parameters. Null texts match nothing; rows without an id are not reported. Repeated
    rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    literal = F.size(F.filter(F.slice("words", 1, F.col("length")), lambda w: _slot_type(w).isNull()))
    every_kind = [(n, exact) for n in range(1, window + 1) for exact in (False, True)]
    wanted = keyed_windows(items, "item_id", every_kind, window).where(F.col("length") == F.least("size", F.lit(window)))
    wanted = wanted.where(F.col("exact") == (2 * literal < window)).drop("size").distinct()
    wanted = durable(wanted.withColumnsRenamed({"at": "item_at", "words": "item_words"}))
    template_at = F.when(~F.col("exact"), F.col("item_at"))
    sizes = wanted.groupBy("item_id").agg(
        _words_covered(F.collect_set("item_at"), F.max("length")).alias("words"),
        _words_covered(F.collect_set(template_at), F.max("length")).alias("template_words"),
    )

    counts = {(r["length"], r["exact"]): r["count"] for r in wanted.groupBy("length", "exact").count().collect()}
    texts = document_texts(docs).where(F.col("doc_id").isNotNull())
    present = keyed_windows(texts, "doc_id", sorted(counts) or [(window, False)], window).select("doc_id", "at", "hash", "words")
    small = sum(counts.values()) <= BROADCAST_WINDOWS
    both = F.arrays_zip("item_words", F.slice("words", 1, F.col("length")).alias("words"))
    found = present.join(F.broadcast(wanted) if small else wanted, "hash").withColumn("both", both)

    def is_slot(pair: Column) -> Column:
        return ~F.col("exact") & _slot_type(pair["item_words"]).isNotNull()

    same_word = F.forall("both", lambda b: is_slot(b) | (F.lower(b["item_words"]) == F.lower(b["words"])))
    slots = F.filter("both", is_slot)

    # One alignment: the same distance between the places in document and item. Words are
    # compared here, as a filter would become part of the join and end its generated code.
    pairs = F.flatten(F.collect_set(F.when(same_word, slots)))
    aligned = found.groupBy("doc_id", "item_id", "length", "exact", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.when(same_word, F.col("item_at"))).alias("matched"), F.array_distinct(pairs).alias("pairs")
    )
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_words"]))) == F.size("pairs")
    unchanged = F.forall("pairs", lambda p: p["item_words"] == p["words"])
    in_templates = F.when(~F.col("exact"), F.col("matched"))
    per_item = (
        aligned.where(consistent & (F.size("matched") > 0))
        .groupBy("doc_id", "item_id", "length")
        .agg(
            _words_covered(F.flatten(F.collect_list("matched")), F.col("length")).alias("matched"),
            _words_covered(F.flatten(F.collect_list(in_templates)), F.col("length")).alias("template_matched"),
            F.min(unchanged).alias("same_values"),
        )
    )
    share = F.greatest(F.col("matched") / F.col("words"), F.try_divide("template_matched", "template_words"))
    return per_item.join(sizes, "item_id").select("doc_id", "item_id", share.alias("share"), "same_values").where(F.col("share") >= min_share)
