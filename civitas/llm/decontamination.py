"""Finding passages of benchmark items in training documents, with native column expressions only.

An occurrence of a window of ``w`` consecutive words is found by a shorter seed.
A document is cut into steps of ``w // 2 + 1`` words; whatever a window's place,
it covers the seed that begins one of those steps.  So one seed a step is hashed
and looked up in the broadcast set of the benchmark's seeds, and only the words
around a hit are compared, window by window, with the benchmark's texts.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.store import broadcast_within, free_name, stored
from civitas.sources.tables import table_path

# Everything in ASCII but digits and letters stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WINDOW = 13
BROADCAST_ROWS = 1_000_000


def words_of(text: Column | str) -> Column:
    """Runs of digits, letters and characters outside ASCII, in their own case."""
    return F.array_remove(F.split(text, f"{BETWEEN}+"), "")


def joined(words: Column, start: Column, n: int) -> Column:
    """``n`` words as one text, A-Z in lower case."""
    return F.translate(F.array_join(F.slice(words, start, F.lit(n)), " "), ascii_uppercase, ascii_lowercase)


def seed(words: Column, start: Column, n: int) -> Column:
    """Hash of ``n`` words in lower case; words that differ outside ASCII alone may share it."""
    return F.xxhash64(F.lower(F.array_join(F.slice(words, start, F.lit(n)), " ")))


def starts(n: Column, length: int, step: int = 1) -> Column:
    """Places ``1, 1 + step, ...`` at which ``length`` of ``n`` words begin."""
    return F.when(n >= length, F.sequence(F.lit(1), n - (length - 1), F.lit(step))).otherwise(F.array().cast("array<int>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(length, words, start, item_id)`` for each window; an item of fewer words is one window, of its own length."""
    items = benchmark.select("item_id", words_of("text").alias("words")).withColumn("n", F.size("words")).where("n > 0")
    items = items.withColumn("length", F.least("n", F.lit(window)))
    return items.select("length", "words", "item_id", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("length") + 1)).alias("start"))


def find_windows(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """``(doc_id, mark, first, last, items)`` for each occurrence of the windows of one length."""
    size = (length + 1) // 2
    step = length + 1 - size
    own = windows.where(F.col("length") == length)
    seeds = own.select(F.explode(F.transform(F.sequence(F.col("start"), F.col("start") + (length - size)), lambda i: seed(F.col("words"), i, size))).alias("seed"))
    texts = own.groupBy(joined(F.col("words"), F.col("start"), length).alias("window")).agg(F.collect_set("item_id").alias("items"))
    words, n = F.col("words"), F.size("words")

    def around(at: Column) -> Column:
        begin = F.greatest(at - (step - 1), F.lit(1))
        return F.struct(seed(words, at, size).alias("seed"), begin.alias("begin"), F.slice(words, begin, at - begin + length).alias("words"))

    steps = docs.select("doc_id", "mark", F.explode(F.transform(starts(n, size, step), around)).alias("step")).select("doc_id", "mark", "step.*")
    near = steps.join(broadcast_within(seeds.distinct(), BROADCAST_ROWS), "seed", "left_semi")
    places = near.select("doc_id", "mark", "begin", "words", F.explode(starts(n, length)).alias("at"))
    found = places.select("doc_id", "mark", (F.col("begin") + F.col("at") - 1).alias("first"), joined(words, F.col("at"), length).alias("window"))
    hits = found.join(broadcast_within(texts, BROADCAST_ROWS), "window")
    return hits.select("doc_id", "mark", "first", (F.col("first") + (length - 1)).alias("last"), "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each row of ``docs(doc_id, text)`` shares with ``benchmark(item_id, text)``.

    Returns ``doc_id``, ``mark`` (a hash of the text, which tells rows with one
    id apart), ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``spans`` (first and last word of each occurrence, in order) and ``items``
    (ids, as sorted texts, of the items with occurring windows).  NULL and empty
    texts have no words; an item without words has no window.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    split = keyed.select("doc_id", "mark", words_of("text").alias("words"))
    windows = stored(item_windows(benchmark, window), "benchmark-windows")
    lengths = [r[0] for r in windows.select("length").distinct().collect()]
    counted = keyed.select("doc_id", "mark", F.coalesce(F.size(words_of("text")), F.lit(0)).cast("long").alias("n_words"))
    clean = {
        "n_hit": F.lit(0).cast("long"),
        "spans": F.array().cast("array<struct<first:int,last:int>>"),
        "items": F.array().cast("array<string>"),
    }
    if not lengths:
        return counted.withColumns(clean)
    hits = reduce(DataFrame.union, [find_windows(split, windows, n) for n in sorted(lengths)])
    grouped = hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark")).agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.transform("items", lambda i: i.cast("string")))))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["last"] - F.greatest(a["upto"], s["first"] - 1), F.lit(0))).alias("n"),
            F.greatest(a["upto"], s["last"]).alias("upto"),
        ),
        lambda a: a["n"],
    )
    grouped = grouped.withColumn("n_hit", covered)
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("mark") == F.col("hit_mark"))
    out = counted.join(grouped, same, "left")
    return out.select("doc_id", "mark", "n_words", *[F.coalesce(c, value).alias(c) for c, value in clean.items()])


def is_contaminated(share: int = 20) -> Column:
    """True where hit words are at least one in ``share``."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, spans_only: bool = False) -> DataFrame:
    """``docs`` without contaminated documents or, with ``spans_only``, without the hit words of any document.

    Columns stay as they are; removed words take the characters before them
    along.  Rows with a NULL id or text are judged like any other.
    """
    found = benchmark_hits(docs, benchmark, window).where("n_hit > 0")
    found = found if spans_only else found.where(is_contaminated())
    key, mark, spans = free_name(docs, "hit_id"), free_name(docs, "hit_mark"), free_name(docs, "hit_spans")
    found = found.select(F.col("doc_id").alias(key), F.col("mark").alias(mark), F.col("spans").alias(spans)).dropDuplicates([key, mark])
    same = docs["doc_id"].eqNullSafe(found[key]) & (F.xxhash64(docs["text"]) == found[mark])
    if not spans_only:
        return docs.join(found, same, "left_anti")
    pieces = F.regexp_extract_all("text", F.lit(f"({BETWEEN}*[^{BETWEEN[1:]}+)"))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (i + 1).between(s["first"], s["last"])))
    rest = F.substr("text", F.length(F.array_join(pieces, "")) + 1)
    cleaned = F.concat(F.array_join(kept, ""), rest)
    joined_docs = docs.join(found, same, "left")
    return joined_docs.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(cleaned)).select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and whether that makes it contaminated."""
    docs, benchmark = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    hits = benchmark_hits(docs, benchmark)
    digest = F.sha2(F.array_join("items", ","), 256)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), is_contaminated().alias("contaminated"))
