"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart.

Fingerprints form a binary trie.  Its self-join walks pairs of nodes down
together, adds up the bits in which they differ, and drops a pair as soon as it
exceeds its budget.  Of two fingerprints within three bits, one half differs in
at most one bit; so the trie is joined twice, with either half on top, and the
upper half's budget is only a third of the whole.

Equal fingerprints are joined as one.  Pairs of subtrees are spread over tasks,
each of which holds 8 bytes per fingerprint and returns one link per fingerprint
at most, however many pairs it finds.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.llm.components import component_roots
from volpanel.llm.tables import keep_table, read_documents, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
HASH_SEED = 42
#: Fingerprints in a subtree, on average, when the trie is spread over tasks.
SUBTREE_SIZE = 30_000
#: Node pairs that a task expands at a time.
FRONTIER = 1_000_000


# -- fingerprints -------------------------------------------------------------------

def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of UTF-8 text: each bit is set if over half of the shingles' hashes set it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*[tokens[k:] for k in range(min(words, len(tokens)))]))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, key: str, text: str = "text",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every row, the fingerprint as a signed bigint; null texts give 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_buffer().to_pybytes(), words) for t in batch["_text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(prints.view(np.int64))], [key, "fingerprint"])

    rows = documents.select(key, text_of(text).cast("binary").alias("_text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(hashed, f"`{key}` {kind}, fingerprint bigint")


# -- the trie join ------------------------------------------------------------------

def _split(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the ones of ``bit`` begin in each range [low, high) of equal higher bits."""
    one = np.uint64(1 << bit)
    above = values[low] & ~np.uint64((1 << (bit + 1)) - 1)
    return np.clip(np.searchsorted(values, above | one), low, high)


def trie_pairs(values: np.ndarray, roots: list[tuple[int, int, int, int, int]], top_bit: int,
               upper_budget: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of values within ``budget`` bits, found by walking down pairs of trie nodes.

    ``values`` is ascending and distinct.  A node is a range of it; ``roots``
    are pairs of nodes (a_low, a_high, b_low, b_high, bits they differ in)
    whose next bit is ``top_bit``.  The upper 32 bits may differ in
    ``upper_budget`` bits at most.
    """
    stack = [(top_bit, np.array(roots, dtype=np.int64).reshape(-1, 5).T)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a_low, a_high, b_low, b_high, _ = pairs
        single = (a_high - a_low == 1) & (b_high - b_low == 1)
        if bit < 0:
            single[:] = True
        if single.any():
            a, b = a_low[single], b_low[single]
            close = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= budget)
            yield a[close], b[close]
            a_low, a_high, b_low, b_high, _ = pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        a_mid, b_mid = _split(values, a_low, a_high, bit), _split(values, b_low, b_high, bit)
        differ, same = pairs[4], a_low == b_low
        children = np.concatenate([
            np.stack([a_low, a_mid, b_low, b_mid, differ]), np.stack([a_mid, a_high, b_mid, b_high, differ]),
            np.stack([a_low, a_mid, b_mid, b_high, differ + 1]),
            np.stack([a_mid, a_high, b_low, b_mid, differ + 1])[:, ~same]], axis=1)
        allowed = upper_budget if bit >= BITS // 2 else budget
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= allowed)
        stack.append((bit - 1, children[:, alive]))


def _forest(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position reachable from each one, after joining all pairs."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (low, high) that join all ``fingerprint`` values within ``distance`` bits into components.

    ``prints`` holds each value once.  The links are a spanning forest per
    task, so a dense group of n values gives about n links, not n squared.
    """
    depth = min(16, max(1, math.ceil(math.log2(max(1, prints.count()) / SUBTREE_SIZE + 1))))
    half, upper = BITS // 2, distance // 2

    def joined(group: pa.Table) -> pa.Table:
        turned, a, b = group["turned"][0].as_py(), group["a"][0].as_py(), group["b"][0].as_py()
        values = group["value"].to_numpy().view(np.uint64)
        values = np.unique((values << np.uint64(half)) | (values >> np.uint64(half)) if turned else values)
        edges = [int(np.searchsorted(values >> np.uint64(BITS - depth), x, side)) for x in (a, b) for side in ("left", "right")]
        root = _forest(len(values), trie_pairs(values, [(*edges, int(a != b))], BITS - depth - 1, upper, distance))
        linked = np.flatnonzero(root != np.arange(len(root)))
        pair = np.stack([values[root[linked]], values[linked]])
        pair = ((pair << np.uint64(half)) | (pair >> np.uint64(half)) if turned else pair).view(np.int64)
        return pa.table({"low": pair.min(axis=0), "high": pair.max(axis=0)} if len(linked) else
                        {"low": pa.array([], pa.int64()), "high": pa.array([], pa.int64())})

    value = F.col("fingerprint")
    views = F.explode(F.array(
        F.struct(F.lit(False).alias("turned"), F.shiftrightunsigned(value, BITS - depth).alias("node")),
        F.struct(F.lit(True).alias("turned"),
                 F.shiftrightunsigned(F.shiftleft(value, half), BITS - depth).alias("node"))))
    # Each subtree meets itself and those one bit away; with a larger upper budget, two bits away and so on.
    masks = [m for m in range(1 << depth) if m.bit_count() <= upper]
    node = F.col("view.node")
    meets = F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))
    pairs = (prints.select(value.alias("value"), views.alias("view")).select("value", "view", meets.alias("mask"))
             .select("value", "view.turned", F.least(node, node.bitwiseXOR(F.col("mask"))).alias("a"),
                     F.greatest(node, node.bitwiseXOR(F.col("mask"))).alias("b")))
    return pairs.groupBy("turned", "a", "b").applyInArrow(joined, "low bigint, high bigint")


def grouped(prints: DataFrame, key: str, distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, fingerprint) rows with ``component_id``: the smallest key reachable over near fingerprints."""
    own = keep_table(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "fingerprints")
    roots = component_roots(near_links(own.select("fingerprint"), distance))
    placed = own.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    first = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(placed.join(first, "root").select("fingerprint", "component_id"), "fingerprint")


def without_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies: the one with the smallest key.

    Rows keep all their columns.  Of rows that share this key as well, one stays.
    """
    body = F.xxhash64(text_of(text))
    rows = documents.select(F.struct(F.col(key), body.alias("body")).alias("id"), F.col(text).alias("text"))
    prints = keep_table(with_fingerprints(rows, "id"), "prints")
    firsts = grouped(prints, "id").select(F.col("component_id").alias("id")).distinct()
    # One column to join on and to drop equal rows by, so that the texts move once.
    tagged = documents.select(F.struct("*").alias("row"), F.struct(F.col(key), body.alias("body")).alias("id"))
    return tagged.join(firsts, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    prints = keep_table(with_fingerprints(read_documents(spark, folder), "doc_id"), "prints")
    return grouped(prints, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
