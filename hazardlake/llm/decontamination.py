"""Benchmark items whose passages occur in documents, found with built-in functions only.

A passage is a window of ten consecutive words of an item; a shorter item is one window. Every
window is a set of short shingles, runs of up to three words. To hold a window, a document must hold
all of its shingles, so the one that is rarest over all documents is the only prefix token needed to find
the candidates. Those that would begin before the first word or end behind the last are out; the
others are verified by shingles that cover the whole window, each at its own place.

One pass over the documents finds all places of shingles that the benchmark has. All later steps
work on these places, spread by document and place, so neither a passage in every document nor a very long
text ends in one task. Tables of the benchmark are written first: Spark broadcasts one only
when its files are small, and otherwise sorts and merges.

A-Z equal a-z, and words consist of letters, digits and all characters beyond ASCII. Null and empty texts have
no words. Rows that repeat id and text get the same result each. Items that share an id count once; those without
an id are never named, though words of their passages count as hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.session import new_run_dir
from hazardlake.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Words of a text that are looked at together; bounds the arrays that a long text needs.
BLOCK_WORDS = 4096

#: All ASCII characters that are no part of a word, once letters are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, window) of all windows, their words joined by spaces; an item with fewer words is one."""
    found = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    return found.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.array_join(F.slice("words", F.col("start"), F.lit(window_words)), " ").alias("window")).distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of every window with its offset; those ``needed`` cover all words together."""
    parts = F.split("window", " ")
    width = F.least(F.lit(SHINGLE_WORDS), F.size("parts"))
    last = F.size("parts") - width
    return windows.select("window", parts.alias("parts")).select(
        F.xxhash64("window").alias("window"), F.size("parts").alias("size"), width.alias("width"), "parts",
        F.explode(F.sequence(F.lit(0), last)).alias("offset")).select(
        "window", "size", "width", "offset", F.array_join(F.slice("parts", F.col("offset") + 1, F.col("width")), " ").alias("shingle"),
        ((F.col("offset") % F.col("width") == 0) | (F.col("offset") == F.col("size") - F.col("width"))).alias("needed"))


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """(doc, doc_id, n_words, place, shingle) of every run of as many words as one of ``widths``.

    Each document has one more row, whose shingle begins with a space and so equals no other.
    """
    last = F.greatest(F.lit(0), F.size("words") - 1)
    longest = max(widths, default=1)
    blocks = F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK_WORDS)), lambda start: F.struct(
        start.alias("start"), F.slice("words", start + 1, F.lit(BLOCK_WORDS + longest - 1)).alias("part")))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", words(F.col("text")).alias("words")).select(
        "doc", "doc_id", F.size("words").alias("n_words"), F.explode(blocks).alias("block"))
    runs = F.arrays_zip(*(F.slice("block.part", k + 1, F.lit(BLOCK_WORDS)).alias(f"w{k}") for k in range(longest)))
    rows = rows.select("doc", "doc_id", "n_words", F.col("block.start").alias("start"), F.posexplode_outer(runs).alias("at", "run"))
    place = F.col("start") + F.coalesce("at", F.lit(0))
    shingles = [F.when(F.col(f"run.w{k - 1}").isNotNull(), F.concat_ws(" ", *(f"run.w{i}" for i in range(k)))) for k in widths]
    own = F.when(place == 0, F.concat(F.lit(" "), F.col("doc").cast("string")))
    return rows.select("doc", "doc_id", "n_words", place.alias("place"), F.explode(F.array(own, *shingles)).alias("shingle")) \
        .where(F.col("shingle").isNotNull())


def find_leaks(docs: DataFrame, items: DataFrame, folder: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit and the sorted ids of ``items`` with windows in it.

    ``docs`` has doc_id and text, ``items`` item_id and text. ``n_hit`` counts the words that lie in any
    occurrence of a window. Intermediate tables are written below ``folder``.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    item_windows = stored(_item_windows(items, window_words), "item_windows")
    window_shingles = stored(_window_shingles(item_windows.select("window").distinct()), "window_shingles")
    shingles = stored(window_shingles.select("shingle", F.xxhash64("shingle").alias("found")).distinct(), "shingles")
    widths = sorted(row.width for row in window_shingles.select("width").distinct().collect())
    places = stored(
        _document_shingles(docs, widths).join(shingles, "shingle", "left")
        .where(F.col("found").isNotNull() | F.startswith("shingle", F.lit(" ")))
        .select("doc", "doc_id", "n_words", "place", "found"), "places")
    hits = places.where(F.col("found").isNotNull()).select("doc", "n_words", "place", "found").distinct()

    parts = window_shingles.withColumn("found", F.xxhash64("shingle"))
    counts = hits.groupBy("found").agg(F.count("*").alias("hits"))
    rarest = F.min(F.struct(F.coalesce("hits", F.lit(0)).alias("hits"), "offset", "found", "size", "width"))
    prefixes = parts.join(counts, "found", "left").groupBy("window").agg(rarest.alias("r")).where("r.hits > 0").select(
        "window", "r.found", "r.offset", "r.size", "r.width")
    start = F.col("place") - F.col("offset")
    candidates = hits.join(prefixes, "found").where((start >= 0) & (start + F.col("size") <= F.col("n_words"))).select(
        "doc", start.alias("start"), "window", "size", "width")
    expected = candidates.join(parts.where("needed").select("window", "offset", "found"), "window").withColumn(
        "place", F.col("start") + F.col("offset"))
    windows = stored(
        expected.join(hits.select("doc", "place", "found"), ["doc", "place", "found"])
        .groupBy("doc", "start", "window", "size", "width").count()
        .where(F.col("count") == F.ceil(F.col("size") / F.col("width"))).select("doc", "start", "window", "size"), "windows")

    end = F.col("start") + F.col("size")
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = windows.groupBy("doc", "start").agg(F.max(end).alias("end")).withColumn(
        "from", F.greatest("start", F.max("end").over(before))).groupBy("doc").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).alias("n_hit"))
    leaked = windows.select("doc", "window").distinct().join(
        item_windows.select("item_id", F.xxhash64("window").alias("window")), "window").groupBy("doc").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    return places.where(F.col("found").isNull()).join(covered, "doc", "left").join(leaked, "doc", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it holds passages of."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                       new_run_dir(spark, "decontamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
