"""Benchmark passages inside training documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words, and a document is
contaminated where it holds all of a window.  A window is a set of three-word
shingles at fixed places.  To hold the window a document must hold its rarest
shingle, so only that one, the prefix, is joined; all shingles are ordered by how
often the corpus has them.  The shingle's place then says where the window would
begin and end in the document, which drops those that don't fit in, and the
remaining ones are verified shingle by shingle over exactly the window's words.

The texts are read once.  What leaves that pass is one row per document and one
per word that begins a shingle of some item; everything is Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volpanel.llm.tables import keep_table, let, read_documents, text_of
from volpanel.operators.joins import broadcast_if_bounded

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Everything in ASCII but digits and letters separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The key of the row that stands for a whole document.
DOCUMENT = 0


def words_of(text: Column) -> Column:
    """The words of a text, with only A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def shingle_keys(words: Column, width: int) -> Column:
    """A hash of the ``width`` words from each word on; fewer words at the end give other keys."""
    return F.transform(words, lambda word, i: F.xxhash64(
        F.lit(width), word, *[F.get(words, i + k) for k in range(1, width)]))


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """(keys, length, width, items): each distinct window's shingles in order, its words and its items.

    An item shorter than a window is one window; one shorter than a shingle has
    a single, narrower shingle.  Items without words, null ones included, have none.
    """
    def cut(words: Column) -> Column:
        n = F.size(words)
        whole = [F.when(n == width, F.array(F.struct(
            F.slice(shingle_keys(words, width), 1, 1).alias("keys"), n.alias("length"), F.lit(width).alias("width"))))
            for width in range(1, SHINGLE_WORDS)]
        length = F.least(n, F.lit(WINDOW_WORDS))
        windows = let(shingle_keys(words, SHINGLE_WORDS), lambda keys: F.transform(
            F.sequence(F.lit(1), n - length + 1), lambda start: F.struct(
                F.slice(keys, start, length - SHINGLE_WORDS + 1).alias("keys"), length.alias("length"),
                F.lit(SHINGLE_WORDS).alias("width"))))
        return F.coalesce(*whole, F.when(n >= SHINGLE_WORDS, windows))

    rows = items.select(F.col(key).alias("item"), let(words_of(text_of(text)), cut).alias("windows"))
    return rows.select("item", F.inline("windows")).groupBy("keys", "length", "width").agg(
        F.collect_set("item").alias("items"))


def known_shingles(documents: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """Where each document has a shingle of any window: (id, row, n_words, place, shingle).

    ``id`` tells equal rows apart.  Each document also has a row with the
    shingle ``DOCUMENT`` and no place.
    """
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())
    shingles = windows.select(F.explode("keys").alias("shingle")).distinct()
    header = documents.sparkSession.range(1).select(F.lit(DOCUMENT).cast("long").alias("shingle"))
    keys = let(words_of(text_of(text)), lambda words: F.concat(
        F.array(F.lit(DOCUMENT).cast("long"), F.size(words).cast("long")), *[shingle_keys(words, w) for w in widths]))
    others = [c for c in documents.columns if c != text]
    hashed = documents.select(F.monotonically_increasing_id().alias("id"),
                              F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), keys.alias("keys"))
    # The outer form, as the plain one would test each array for being empty and so make it twice.
    listed = hashed.select("id", "row", F.get("keys", F.lit(1)).alias("n_words"),
                           F.posexplode_outer("keys").alias("at", "shingle"))
    found = listed.where("at != 1").join(broadcast_if_bounded(shingles.unionByName(header)), "shingle")
    place = F.when(F.col("at") > 1, F.pmod(F.col("at") - 2, F.col("n_words")))
    return found.select("id", "row", "n_words", place.cast("int").alias("place"), "shingle")


def with_prefixes(windows: DataFrame, found: DataFrame) -> DataFrame:
    """``windows`` with their rarest shingle and its offset; those with a shingle that no document has are gone."""
    counts = found.where("place is not null").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    placed = windows.select("*", F.posexplode("keys").alias("offset", "shingle")).join(counts, "shingle")
    rarest = F.min(F.struct("n", "shingle", "offset")).alias("rarest")
    return (placed.groupBy("keys", "length", "width").agg(rarest, F.first("items").alias("items"), F.count(F.lit(1)).alias("known"))
            .where(F.col("known") == F.size("keys"))
            .select("keys", "length", "items", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset")))


def _covered(spans: Column) -> Column:
    """Words inside any of the (start, length) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, span: F.struct(
        (seen["n"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(span["start"], seen["end"]))).alias("n"),
        F.greatest(seen["end"], span["start"] + span["length"]).alias("end")))["n"]


def contaminated_words(documents: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """Every document's words and those inside a benchmark window.

    Columns: ``row`` (the document's columns but the text), ``n_words``,
    ``n_hit`` and ``items`` (the ids of the items with a window in it).  A null
    or empty text has no words.  Equal rows are judged one by one; an empty
    table gives an empty result, and without items nothing is hit.
    """
    windows = keep_table(item_windows(items, item_key, item_text), "windows")
    found = keep_table(known_shingles(documents, windows, text), "known-shingles")
    prefixes = with_prefixes(windows, found)
    reach = WINDOW_WORDS - 1
    near = Window.partitionBy("id").orderBy("place").rangeBetween(-reach, reach)
    around = found.select("*", F.collect_list(F.struct("place", "shingle")).over(near).alias("around"))
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    joined = around.join(broadcast_if_bounded(prefixes), "shingle", "left")
    same = F.forall(F.transform("keys", lambda key, i: F.struct((start + i).alias("place"), key.alias("shingle"))),
                    lambda expected: F.array_contains("around", expected))
    hit = F.col("keys").isNotNull() & fits & same
    judged = joined.select("id", "row", "n_words", F.when(hit, F.struct(start.alias("start"), "length")).alias("span"),
                           F.when(hit, F.col("items")).alias("items"))
    return judged.groupBy("id").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
        F.collect_set("items").alias("items")).select(
        "row", "n_words", _covered(F.col("spans")).alias("n_hit"), F.array_distinct(F.flatten("items")).alias("items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found in it."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    found = contaminated_words(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
