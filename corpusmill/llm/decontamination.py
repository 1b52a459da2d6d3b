"""Find benchmark passages in documents by a prefix-filtered join on word shingles.

Every run of ``window`` words of a benchmark item is looked for in every
document. A document holds such a window only if it holds all its shingles, so
one of them is enough to find the places worth a look: the one that is rarest in
the documents. Its place in the window says where in the document the window
would start; places where it would not fit are left out, and at the others all
words are compared.

The benchmark's windows are sent to all tasks in blocks of bounded size, so
documents are never shuffled and a passage found in a third of them does no harm.
Documents are stored in pieces of bounded length that overlap by one window less
one word, so a very long text costs no more for each word than a short one.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import stored, whole_text

#: What lies between words in a text in which A to Z are small. Digits, letters and all that isn't ASCII make words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a shingle, and windows that are sent to all tasks at once.
SHINGLE, BLOCK = 5, 200_000
#: Places of a document that one piece covers.
PIECE = 64


def words_of(text_col: str) -> Column:
    """The words of a text, with A to Z made small; none for null."""
    text = whole_text(text_col)
    # Both give the same for a text of ASCII alone, where lower is much faster.
    small = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(small, BETWEEN), "")


def _pieces(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each document's words in pieces: row, id, n_words, first (the place of the piece's first word) and words.

    Any ``window`` words in a row start in exactly one piece's first ``PIECE`` words and
    end in the same piece. A document without words has one empty piece.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), words_of(text_col).alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - 1, F.lit(0)), F.lit(PIECE))
    cut = F.transform(starts, lambda i: F.struct(i.alias("first"), F.slice("all", i + 1, PIECE + window - 1).alias("words")))
    return (rows.select("id", "row", F.size("all").cast("bigint").alias("n_words"), F.explode(cut).alias("piece"))
            .select("id", "row", "n_words", "piece.first", "piece.words"))


def _shingles(words: str, length: int) -> Column:
    """A 64-bit key for each run of ``length`` words, in order."""
    last = F.size(words) - length + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, length)))) \
        .otherwise(F.array().cast("array<bigint>"))


def _windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The distinct windows of all items with a number for the set of items that hold them, and the members of these sets.

    Items that share a passage share its windows, so a set is stored once however
    many windows and documents refer to it. Two sets are taken to be equal if their sizes and
    two sums of 64-bit hashes are.
    """
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(text_col).alias("words"))
    last = F.greatest(F.size("words") - window + 1, F.lit(1))
    held = stored(words.where(F.size("words") > 0).select("item", "words", F.explode(F.sequence(F.lit(1), last)).alias("at"))
                  .select(F.slice("words", F.col("at"), window).alias("window"), "item").distinct(), "benchmark-windows")
    sums = [F.sum(F.xxhash64("item", F.lit(i)).cast("decimal(38,0)")) for i in range(2)]
    windows = stored(held.groupBy("window").agg(F.sha2(F.concat_ws(":", F.count("*"), *sums), 256).alias("items")),
                     "distinct-windows")
    shown = windows.groupBy("items").agg(F.min("window").alias("window"))
    return windows, stored(shown.join(held, "window").select("items", "item"), "benchmark-sets")


def _occurrences(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Where the windows, few enough to be sent to all tasks, occur in the documents: row, start, end and items.

    ``length`` is the number of words of a shingle; no window has fewer words.
    """
    placed = windows.select("*", F.posexplode(_shingles("window", length)).alias("offset", "key"))
    keys = docs.select("row", "first", "words", F.posexplode(_shingles("words", length)).alias("at", "key"))
    counts = (keys.select("key").join(F.broadcast(placed.select("key").distinct()), "key", "left_semi")
              .groupBy("key").agg(F.count("*").alias("rows")))
    # A window with a shingle that no document holds occurs nowhere.
    rarest = stored(placed.join(counts, "key", "left")
                    .groupBy("window", "items")
                    .agg(F.min(F.struct(F.coalesce("rows", F.lit(0)).alias("rows"), "key", "offset")).alias("rare"))
                    .where("rare.rows > 0")
                    .select("window", "items", "rare.key", "rare.offset", F.size("window").alias("length")), "rarest-shingles")
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start < PIECE) & (start + F.col("length") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("window")
    return (keys.join(F.broadcast(rarest), "key").where(fits & same)
            .select("row", (F.col("first") + start).alias("start"), (F.col("first") + start + F.col("length")).alias("end"), "items"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document repeats the benchmark, and which items.

    Returns one row per document: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence of ``window`` words in a row of an item), ``n_items`` and ``items``,
    the ids of these items as strings, in order and joined by commas (empty if none).
    An item with fewer words is looked for as a whole, one without words not at all.
    Null texts have no words. Items without an id count for ``n_hit`` only, and items
    that share an id are one item. Null and repeated document ids are ordinary rows. If
    either table is empty, nothing is hit. Other columns are not read.
    """
    rows = stored(_pieces(docs, id_col, text_col, window), "document-words")
    windows, sets = _windows(benchmark, window, item_col, item_text_col)
    length = F.least(F.size("window"), F.lit(SHINGLE))
    found = []
    for size, count in sorted(windows.groupBy(length).count().collect()):  # at most SHINGLE rows
        blocks = -(-count // BLOCK)
        for block in range(blocks):
            part = windows.where((length == size) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
            found.append(stored(_occurrences(rows, part, size), "benchmark-hits"))
    everyone = rows.where(F.col("first") == 0).select("row", F.col("id").alias(id_col), "n_words")
    if not found:
        return everyone.select(id_col, "n_words", F.lit(0).cast("bigint").alias("n_hit"),
                               F.lit(0).cast("bigint").alias("n_items"), F.lit("").alias("items"))
    # Words that an earlier occurrence has already covered count once.
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    hits = stored(reduce(DataFrame.unionByName, found).withColumn("covered", covered).groupBy("row")
                  .agg(F.sum("covered").alias("n_hit"), F.sort_array(F.collect_set("items")).alias("sets")), "hit-documents")
    # Documents that repeat the same passages name the same sets, which are looked up once for all of them.
    named = (hits.select("sets").distinct().select("sets", F.explode("sets").alias("items"))
             .join(sets, "items").where("item is not null").select("sets", "item").distinct()
             .groupBy("sets").agg(F.count("*").alias("n_items"), F.array_join(F.sort_array(F.collect_list("item")), ",").alias("items")))
    return (everyone.join(hits.join(named, "sets", "left"), "row", "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"), F.coalesce("items", F.lit("")).alias("items")))
