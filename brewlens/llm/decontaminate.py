"""Benchmark passages in training texts, found with a positional inverted index.

Each occurrence of a benchmark word in a document is stored as a posting: word, document,
position. A test passage is a window of ``n`` consecutive words of a benchmark item (a
shorter item is one window). Its two rarest words are looked up first and their lists,
each shifted by the word's place in the window, are intersected. Where both point to the
same start, the remaining words' lists decide whether the whole phrase stands there; where
the starts differ by at most ``slop`` words, it is a proximity match.

Everything runs as DataFrame operations. Words are runs of letters and digits after A-Z
are lower-cased; every character beyond ASCII counts as a letter. Null texts have no words,
and rows that share an id are judged one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlens.llm.common import stored, whole, without

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
SLOP = 5
STRETCH = 32  # words of a text that are matched together
SHARE = 20  # contaminated: at least one word in SHARE lies in a benchmark passage


def words_of(text: str) -> Column:
    """The text's words in order. Only texts beyond ASCII need letter-by-letter lowering."""
    t = whole(text)
    lowered = F.when(F.length(t) == F.octet_length(t), F.lower(t)).otherwise(
        F.translate(t, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def benchmark_words(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, place, word`` of every benchmark word; ``item`` numbers the benchmark's rows."""
    rows = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col(id_col).alias("item_id"), words_of(text_col).alias("words"))
    return stored(rows.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")), "benchmark-words")


def build_index(docs: DataFrame, vocabulary: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: ``row, doc_id, pos, term`` for each occurrence of a word of
    ``vocabulary`` (``word, term``). Each document ends with a posting of term 0, whose
    position is the document's word count; only it carries the id."""
    marks = vocabulary.select("word", "term").union(docs.sparkSession.range(1).select(F.lit(""), F.lit(0).cast("long")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.array_append(words_of(text_col), F.lit("")).alias("words"))
    postings = rows.select("row", "doc_id", F.posexplode("words").alias("pos", "word")).join(marks, "word")
    return stored(postings.select("row", F.when(F.col("term") == 0, F.col("doc_id")).alias("doc_id"), "pos", "term"), "word-index")


def _windows(items: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """``item, start, size, first, second``: each window with its two rarest words as
    (place, term). A window of one word has it twice. Absent words make a window moot."""
    counts = index.groupBy("term").agg(F.count("*").alias("uses"))
    used = items.join(counts, "term", "left").select("item", "length", "place", "term", F.coalesce("uses", F.lit(0)).alias("uses"))
    last = F.greatest(F.col("length") - n, F.lit(0))
    first = F.greatest(F.col("place") - n + 1, F.lit(0))
    spread = used.withColumn("start", F.explode(F.sequence(F.least(first, last), F.least("place", last))))
    rare = F.sort_array(F.collect_list(F.struct("uses", "place", "term")))
    by = spread.groupBy("item", "start", F.least("length", F.lit(n)).alias("size")).agg(rare.alias("rare"))
    return by.filter(F.col("rare")[0]["uses"] > 0).select(
        "item", "start", "size", F.col("rare")[0].alias("first"), F.element_at("rare", F.least("size", F.lit(2))).alias("second")
    )


def find_matches(index: DataFrame, items: DataFrame, n: int = WINDOW_WORDS, slop: int = SLOP) -> tuple[DataFrame, DataFrame]:
    """Phrase matches ``row, item, at, size`` (the window's words stand at ``at`` and after)
    and proximity matches ``row, item``."""
    windows = stored(_windows(items, index, n), "test-windows")
    # Windows of an item share their rarest words: each pair of words is looked up once.
    pairs = windows.select("item", "first", "second").distinct()

    def shifted(end: str) -> DataFrame:
        probe = pairs.select("item", F.col("first.place").alias("p1"), F.col("second.place").alias("p2"), F.col(f"{end}.term").alias("term"), F.col(f"{end}.place").alias("place"))
        found = index.select("row", "pos", "term").join(probe, "term")
        return found.select("row", "item", "p1", "p2", (F.col("pos") - F.col("place")).alias(f"shift_{end}"))

    # Starts are compared within a stretch of the text only: a text that repeats a word often
    # then yields pairs in proportion to its length.
    def stretch(shift: Column) -> Column:
        return F.floor(shift / STRETCH)

    reach = F.sequence(stretch(F.col("shift_first") - slop), stretch(F.col("shift_first") + slop))
    both = shifted("first").withColumn("stretch", F.explode(reach)).join(
        shifted("second").withColumn("stretch", stretch(F.col("shift_second"))), ["row", "item", "p1", "p2", "stretch"]
    )
    both = stored(both.filter(F.abs(F.col("shift_first") - F.col("shift_second")) <= slop), "near-starts")
    near = both.select("row", "item").distinct()

    starts = both.filter("shift_first = shift_second").join(
        windows.select("item", "start", "size", F.col("first.place").alias("p1"), F.col("second.place").alias("p2")), ["item", "p1", "p2"]
    )
    starts = stored(starts.select("row", "item", "start", "size", (F.col("shift_first") + F.col("start")).alias("at")).distinct(), "phrase-starts")
    # The documents with a start grow with the table, so their ids are never broadcast.
    lists = index.select("row", "pos", "term").join(starts.select("row").distinct().hint("merge"), "row", "left_semi")
    asked = starts.select("row", "item", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place"), (F.col("at") - F.col("start")).alias("shift")).distinct()
    asked = asked.join(items.select("item", "place", "term"), ["item", "place"]).withColumn("pos", F.col("shift") + F.col("place"))
    there = asked.join(lists, ["row", "pos", "term"]).select("row", "item", "shift", "place")
    # Of each alignment, runs of consecutive places that hold a whole window are phrases.
    runs = there.withColumn("run", F.col("place") - F.row_number().over(Window.partitionBy("row", "item", "shift").orderBy("place")))
    runs = runs.groupBy("row", "item", "shift", "run").agg(F.min("place").alias("low"), F.count("*").alias("size"))
    need = items.select("item", F.least("length", F.lit(n)).alias("need")).distinct()
    phrases = runs.join(need, "item").filter("size >= need")
    return phrases.select("row", "item", (F.col("shift") + F.col("low")).alias("at"), "size"), near


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = WINDOW_WORDS, slop: int = SLOP) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any benchmark
    passage), ``n_items``, ``items_sha256``, ``contaminated`` and ``n_near_items`` (items of
    which the two rarest words of a passage stand close to their places)."""
    items = benchmark_words(benchmark)
    words = items.select("word").distinct()
    vocabulary = stored(words.select("word", (F.monotonically_increasing_id() + 1).alias("term")), "benchmark-terms")
    items = stored(items.join(vocabulary, "word").select("item", "item_id", "length", "place", "term"), "benchmark-items")
    index = build_index(docs, vocabulary, id_col, text_col)
    phrases, near = find_matches(index, items, n, slop)
    phrases = stored(phrases, "phrases")
    hits = phrases.select("row", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("pos")).distinct()
    hits = hits.groupBy("row").agg(F.count("*").alias("n_hit"))
    names = items.select("item", F.col("item_id").cast("string").alias("name")).distinct()
    found = phrases.select("row", "item").distinct().join(names, "item").groupBy("row").agg(F.sort_array(F.collect_set("name")).alias("names"))
    close = near.groupBy("row").agg(F.count("*").alias("n_near_items"))
    out = index.filter("term = 0").select("row", "doc_id", F.col("pos").cast("long").alias("n_words"))
    out = out.join(hits, "row", "left").join(found, "row", "left").join(close, "row", "left")
    n_hit, names = F.coalesce("n_hit", F.lit(0)), F.coalesce("names", F.array().cast("array<string>"))
    return out.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * SHARE >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated rows, all columns as they were. Rows that share an id are
    told apart by their texts."""
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    found = contamination(docs.select(own.alias("own"), F.col(text_col).alias("text")), benchmark, "own", "text", **options)
    bad = found.filter("contaminated").select(F.col("doc_id.id").alias("gone_id"), F.col("doc_id.text_key").alias("text_key"))
    return without(docs, bad, id_col, text_col)
