"""Finding and removing benchmark passages in training text.

Test items are cut into windows of consecutive words.  Their hashes form a
broadcast set that every window of every document is looked up in; a hit counts
only if the words themselves are equal.  Everything runs as DataFrame
expressions.  If the benchmark has more windows than ``BROADCAST_WINDOWS``, both
sides are shuffled by window instead; each window then takes only its own words
along, so what is moved grows with the text and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table

WINDOW_WORDS = 13
#: Longest share of hit words a clean document may have is one in this many.
CLEAN_SHARE = 20
BROADCAST_WINDOWS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of digits, ASCII letters and anything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANY_CASE_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def normalised_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for NULL."""
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({_WORD})"), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(key, window, items)``: each distinct window and the items that hold it.

    An item shorter than a window is one window; an item without words is none.
    """
    words = benchmark.select(F.col(id_col).alias("item"),
                             normalised_words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(window_words))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - width + 1)).alias("at")
    windows = words.select("item", "words", width.alias("width"), starts).select(
        "item", F.slice("words", F.col("at"), F.col("width")).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).select(
        F.xxhash64("window").alias("key"), "window", "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``id``, ``text_key``, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the hit windows as (start, end) word positions, end
    exclusive, in order; ``items`` the benchmark items they come from.
    ``text_key`` is a hash of the text, to join back rows whose ids repeat.
    """
    windows = benchmark_windows(benchmark, window_words=window_words)
    # One row per distinct window length: at most ``window_words`` rows.
    sizes = windows.groupBy(F.size("window").alias("width")).count().collect()
    small = sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS
    widths = sorted(r["width"] for r in sizes) or [window_words]
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"), normalised_words(F.col(text_col)).alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    # Position 0 stands for the document itself, so that one without hits stays.
    spots = texts
    if len(widths) > 1:
        spots = spots.withColumn("width", F.explode(F.lit(widths)))
    else:
        spots = spots.withColumn("width", F.lit(widths[0]))
    last = F.greatest(F.size("words") - F.col("width") + 1, F.lit(0))
    spots = spots.withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    window = F.slice("words", F.greatest("at", F.lit(1)), F.col("width"))
    spots = spots.withColumn("spot", F.when(F.col("at") > 0, F.xxhash64(window)))
    document = ["id", "text_key", "n_words"]
    if small:
        windows = F.broadcast(windows)
    else:
        # Only position 0 describes the document; its key spreads these rows and meets no window.
        first = F.col("at") == 0
        spots = spots.select(
            "row", *[F.when(first, F.col(c)).alias(c) for c in document], "at", "width",
            F.when(first, F.xxhash64("row")).otherwise(F.col("spot")).alias("spot"),
            F.when(~first, window).alias("own"))
        window = F.col("own")
    found = spots.join(windows, (F.col("spot") == F.col("key")) & (F.col("window") == window), "left")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("width")).alias("end"))
    found = found.where("at = 0 or key is not null").select(
        "row", *document, "items", F.when(F.col("key").isNotNull(), span).alias("span"))
    spans = F.array_sort(F.collect_list("span")).alias("spans")
    items = F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    if small:
        return found.groupBy("row", *document).agg(spans, items).drop("row")
    return found.groupBy("row").agg(*[F.max(c).alias(c) for c in document], spans, items).drop("row")


def hit_words(spans: Column) -> Column:
    """Number of words inside the ordered spans, each word once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        fresh = span["end"] - F.greatest(span["start"], seen["end"])
        return F.struct((seen["n"] + F.greatest(fresh, F.lit(0))).alias("n"),
                        F.greatest(span["end"], seen["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def is_contaminated(spans: Column, n_words: Column) -> Column:
    """Whether benchmark windows cover at least a twentieth of the words."""
    hits = hit_words(spans)
    return (hits > 0) & (hits * CLEAN_SHARE >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents of which benchmark windows cover less than a twentieth."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col)
    bad = (hits.where(is_contaminated(F.col("spans"), F.col("n_words")))
           .select(F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = F.xxhash64(docs[text_col]).eqNullSafe(F.col("_key")) & docs[id_col].eqNullSafe(F.col("_id"))
    return docs.join(bad, same, "left_anti")


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words inside ``spans`` and the gaps before them."""
    gap, word = _ANY_CASE_GAP, _ANY_CASE_GAP.replace("[", "[^", 1)
    parts = F.regexp_extract_all(text, F.lit(f"({gap}*{word}+)"), F.lit(1))
    inside = lambda i: F.exists(spans, lambda s: (s["start"] <= i + 1) & (i + 1 < s["end"]))
    tail = F.regexp_extract(text, f"({gap}*)$", 1)
    return F.concat(F.array_join(F.filter(parts, lambda _, i: ~inside(i)), ""), tail)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    hits = benchmark_hits(corpus_table(spark, sf_dir, "documents"),
                          corpus_table(spark, sf_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        hit_words(F.col("spans")).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated(F.col("spans"), F.col("n_words")).alias("contaminated"))
