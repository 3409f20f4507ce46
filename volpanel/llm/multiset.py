"""Document fingerprints that add up: a multiset hash over paragraphs.

A text is the multiset of its paragraphs (cut at line ends and after sentence
marks).  Each paragraph hashes to a wide vector of +1 and -1, and a text's
fingerprint is the sum of its paragraphs' vectors, each lane modulo 2^16.
Sums do not depend on order, so texts with the same paragraphs have equal
fingerprints, and a paragraph can be added to or taken from a fingerprint
without the rest of the text.  As the vectors of different paragraphs are
nearly orthogonal, the scalar product of two fingerprints estimates how many
paragraphs their texts share.

A lane's sum is kept as its number of +1s; with the number of paragraphs that
gives the sum.  Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volpanel.llm.tables import let, read_documents, text_of

PARAGRAPH_END = r"\n+|(?<=[.!?|])\s+"
#: 64 lanes from each of this many hashes.
HASHES = 2
PAIRS = 32 * HASHES
LANE_MASK = (1 << 16) - 1
ONE_IN_EACH_HALF = (1 << 32) + 1


def paragraph_hashes(text: Column, side: Column) -> Column:
    """An array with the hashes of every paragraph, led by an empty entry that keeps empty texts."""
    kept = F.filter(F.split(text, PARAGRAPH_END), lambda p: p != "")
    hashes = F.transform(kept, lambda p: F.struct(
        side.alias("side"), *[F.xxhash64(p, F.lit(k)).alias(f"h{k}") for k in range(HASHES)]))
    nothing = F.struct(side.alias("side"), *[F.lit(None).cast("long").alias(f"h{k}") for k in range(HASHES)])
    return F.concat(F.array(nothing), hashes)


def summed(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprints by ``keys`` of exploded ``entry`` rows: ``n`` paragraphs and ``ones`` by lane.

    Two lanes share a bigint, 32 bits apart, so one sum serves both.
    """
    sums = [F.sum(F.shiftrightunsigned(f"entry.h{k}", bit).bitwiseAND(F.lit(ONE_IN_EACH_HALF)))
            for k in range(HASHES) for bit in range(32)]
    totals = entries.groupBy(*keys).agg(
        F.count("entry.h0").alias("n"), *[s.alias(f"pair{i}") for i, s in enumerate(sums)])
    return totals.select(*keys, "n", F.array(*[F.coalesce(f"pair{i}", F.lit(0)) for i in range(PAIRS)]).alias("ones"))


def text_fingerprints(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """(key, n, ones) for the texts of each key together; null texts have no paragraphs."""
    entries = documents.select(key, F.explode(paragraph_hashes(text_of(text), F.lit(0))).alias("entry"))
    return summed(entries, [key])


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of a's paragraphs with b's added (``sign`` 1) or taken away (-1)."""
    return F.struct((a["n"] + sign * b["n"]).alias("n"),
                    F.zip_with(a["ones"], b["ones"], lambda x, y: x + sign * y).alias("ones"))


def lanes(fingerprint: Column) -> Column:
    """The sums by lane, from the two lanes held in each bigint."""
    high = F.transform(fingerprint["ones"], lambda v: 2 * F.shiftright(v, 32) - fingerprint["n"])
    low = F.transform(fingerprint["ones"], lambda v: 2 * v.bitwiseAND(F.lit((1 << 32) - 1)) - fingerprint["n"])
    return F.concat(high, low)


def _product(a: Column, b: Column) -> Column:
    terms = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column, a_square: Column, b_square: Column) -> Column:
    """The estimated share of common paragraphs of two lane arrays, 1 if and only if the lanes are equal."""
    estimate = F.try_divide(2 * _product(a, b), a_square + b_square)
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(F.coalesce(estimate, F.lit(0.0)), F.lit(0.0)),
                                                 F.lit(1 - 1e-9)))


def as_text(fingerprint: Column) -> Column:
    """The number of paragraphs and all lanes modulo 2^16, in hexadecimal digits."""
    halves = (LANE_MASK << 32) + LANE_MASK
    quads = [F.get(fingerprint["ones"], i).bitwiseAND(F.lit(halves)).bitwiseOR(
        F.shiftleft(F.get(fingerprint["ones"], i + 1).bitwiseAND(F.lit(halves)), 16)) for i in range(0, PAIRS, 2)]
    return F.lower(F.concat(*[F.lpad(F.hex(q), 16, "0") for q in [fingerprint["n"], *quads]]))


def _bucket_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are below ``value``, by halving."""
    table = F.array(*[F.lit(b).cast("long") for b in bounds])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) < value, at + step).otherwise(at))


def in_descending_runs(documents: DataFrame, order: str) -> DataFrame:
    """``documents`` dealt into runs of neighbouring ``order`` values, each with its successor.

    Adds ``run`` and ``guest``.  Inside a run the rows, by descending
    ``order``, are followed by a guest copy of the row that comes after the
    run (after the last run: the very first row), so a window over ``run``
    sees every row's successor.
    """
    spark = documents.sparkSession
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / runs for k in range(1, runs)]
    found = documents.agg(F.percentile_approx(order, shares, 20 * runs)).first()[0]
    bounds = sorted(set(found or []))
    value = F.coalesce(F.col(order), F.lit(-(1 << 63)))
    placed = documents.select("*", _bucket_of(value, bounds).alias("run") if bounds else F.lit(0).alias("run"))
    # One row for each run that has rows, so the list stays as short as `bounds`.
    firsts = sorted(((r["run"], r["first"]) for r in placed.groupBy("run").agg(
        F.max(order).alias("first")).collect()), reverse=True)
    if not firsts:
        return placed.withColumn("guest", F.lit(False))
    before = {run: firsts[i - 1][0] for i, (run, _) in enumerate(firsts)}
    is_first = F.lit(False)
    values = [v for _, v in firsts if v is not None]
    is_first = F.col(order).isin(values) if values else is_first
    if any(v is None for _, v in firsts):
        is_first = is_first | F.col(order).isNull()
    earlier = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    guests = placed.where(is_first).withColumn("run", earlier[F.col("run")])
    return placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    The next document is the one with the next smaller ``doc_id`` (after the
    smallest, the largest); the edited copy has its second half replaced by
    the start of the next text.  Null texts count as empty; rows that share a
    ``doc_id`` follow each other by text; a lone document is its own successor.
    """
    rows = documents.select("doc_id", text_of().alias("text"))
    length = F.char_length("text")
    order = [F.col("guest"), F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    run = Window.partitionBy("run").orderBy(*order)
    following = in_descending_runs(rows, "doc_id").select(
        "run", "guest", "doc_id", "text", F.row_number().over(run).alias("place"),
        F.coalesce(F.lead("text").over(run), F.lit("")).alias("next"))
    half = F.floor(length / 2).cast("int")
    edited = following.select(
        "run", "place", "guest", "doc_id", "text", length.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), length - half), F.substring("next", F.lit(1), half)).alias("edited"))
    entries = edited.select(
        "run", "place", "guest", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.concat(paragraph_hashes(F.col("text"), F.lit(0)),
                           paragraph_hashes(F.col("edited"), F.lit(1)))).alias("entry"))
    keys = ["run", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    sums = summed(entries.select(*keys, F.col("entry.side").alias("side"), "entry"), [*keys, "side"])
    fingerprint = F.struct("n", "ones")
    vectors = sums.select(*keys, "side", as_text(fingerprint).alias("digits"), lanes(fingerprint).alias("lanes"))
    squared = vectors.select("*", _product(F.col("lanes"), F.col("lanes")).alias("square"))
    by_place = Window.partitionBy("run").orderBy("place", "side")
    after = [F.lead(F.struct("digits", "lanes", "square"), k).over(by_place).alias(name)
             for k, name in ((1, "changed"), (2, "next"))]
    def near(other):
        return likeness(F.col("lanes"), F.col(f"{other}.lanes"), F.col("square"), F.col(f"{other}.square"))
    return (squared.select(*keys, "side", "digits", "lanes", "square", *after)
            .where((F.col("side") == 0) & ~F.col("guest"))
            .select("doc_id", "n_chars", "edited_sha256", F.col("digits").alias("fingerprint"),
                    F.col("changed.digits").alias("edited_fingerprint"),
                    near("changed").alias("near_edited"), near("next").alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, with its likeness to an edited copy and to the next document."""
    return edited_fingerprints(read_documents(spark, folder))
