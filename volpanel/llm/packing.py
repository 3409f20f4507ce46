"""Packing documents into as few training sequences as possible.

Documents are dealt over partitions, and each partition packs its own by
best-fit decreasing.  A lower bound from dual feasible functions certifies the
number of sequences where it can't be beaten.  Full sequences stay.  Partitions
above their bound exchange the documents of all their other sequences, certified
ones only those of sequences at most half full, and best-fit decreasing runs
again on what was exchanged.  This goes on until the total equals the bound for
the whole corpus, a single partition has packed the rest, or a round has left over
nine tenths of its pieces in sequences that would be exchanged again, as further
rounds then gain next to nothing.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volpanel.llm.encoder import worker_encoder
from volpanel.llm.tables import keep_table, read_documents, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that one partition packs, on average.
PARTITION_PIECES = 50_000


def token_pieces(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end: int = END_ID,
                 key: str = "doc_id", text: str = "text", id_bytes: int = 4) -> DataFrame:
    """Each text's ids with the end id, in pieces of at most ``capacity``: (key, piece, start, length, ids).

    Only longer documents are cut; their first piece takes the remainder, the
    others are full.  ``ids`` holds little-endian unsigned numbers of
    ``id_bytes`` bytes.  A null text is empty and gives the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, end)
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                ids, starts = encoder.encode(part["_text"].to_pylist())
                ids, sizes = ids.astype(f"<u{id_bytes}"), np.diff(starts)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                to = sizes[row] - (pieces[row] - 1 - piece) * capacity
                at = np.maximum(0, to - capacity)
                slices = [ids[a:b].tobytes() for a, b in zip(starts[row] + at, starts[row] + to)]
                yield pa.RecordBatch.from_arrays(
                    [part[key].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(at), pa.array(to - at),
                     pa.array(slices, pa.binary())], [key, "piece", "start", "length", "ids"])

    rows = documents.select(key, text_of(text).alias("_text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def lower_bound(counts: np.ndarray) -> int:
    """Fewest sequences for ``counts[s]`` pieces of size s, the capacity being the last size.

    For each threshold t the dual feasible function rounds pieces over
    capacity - t up to a whole sequence and those under t down to nothing; the
    best of these sums is a bound, as is the sum of sizes.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    many, total = np.cumsum(counts[::-1])[::-1], np.cumsum((counts * sizes)[::-1])[::-1]
    many, total = np.append(many, 0), np.append(total, 0)
    t = np.arange(capacity // 2 + 1)
    whole = many[capacity - t + 1]
    rest = total[t] - total[capacity - t + 1]
    return int(np.max(whole + -(-rest // capacity)))


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset, and the room left in each sequence.

    ``free`` has a bit for every amount of room that some open sequence has,
    so the tightest fit is its lowest bit from the piece's size upwards.
    """
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    room: list[int] = []
    free = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                free &= ~(1 << left)
        else:
            left, chosen = capacity, len(room)
            room.append(capacity)
        sequence[item], offset[item] = chosen, capacity - left
        room[chosen] = left - size
        if left > size:
            by_room[left - size].append(chosen)
            free |= 1 << (left - size)
    return sequence, offset, np.array(room, dtype=np.int64)


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, every length being 1 to ``capacity``.

    Only the lengths move between partitions.  Equal rows are packed one by
    one; an empty table gives an empty result.
    """
    # The written row numbers tie each length to its row.
    rows = keep_table(pieces.select(F.struct("*").alias("row"), F.col(length).cast("int").alias("length"),
                                    F.monotonically_increasing_id().alias("item")), "pieces")
    by_length = rows.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_length:
        counts[r["length"]] = r["count"]
    bound, left, placed, done = lower_bound(counts), int(counts.sum()), [], 0

    def packed(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        certified = len(room) == lower_bound(np.bincount(lengths, minlength=capacity + 1))
        settled = room < capacity // 2 if certified else room == 0
        return pa.table({"item": group["item"], "length": group["length"], "sequence": pa.array(sequence),
                         "offset": pa.array(offset), "part": group["part"], "settled": pa.array(settled[sequence])})

    open_items, round_ = rows.select("item", "length"), 0
    while left:
        parts = -(-left // PARTITION_PIECES)
        dealt = open_items.withColumn("part", F.pmod(F.xxhash64("item", F.lit(round_)), F.lit(parts)))
        result = keep_table(dealt.groupBy("part").applyInArrow(
            packed, "item bigint, length int, sequence bigint, offset bigint, part bigint, settled boolean"),
            "packed").withColumn("round", F.lit(round_))
        used = result.where("offset = 0").agg(F.count(F.lit(1)), F.count_if("settled")).first()
        remaining = result.where("not settled").count()
        if parts == 1 or done + used[0] == bound or remaining > 0.9 * left:
            placed.append(result)
            break
        placed.append(result.where("settled"))
        open_items, left, done, round_ = result.where("not settled").select("item", "length"), remaining, done + used[1], round_ + 1
    if not placed:
        return rows.select("row.*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    places = placed[0]
    for more in placed[1:]:
        places = places.unionByName(more)
    # 8 bits for the round, 27 for the partition and 28 for the sequence in it.
    number = F.shiftleft(F.col("round").cast("long"), 55) + F.shiftleft("part", 28) + F.col("sequence")
    return rows.join(places.select("item", number.alias("sequence_id"), "offset"), "item").select(
        "row.*", "sequence_id", "offset")


def packed_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Training sequences of ``documents``: each piece's ids and its place (sequence_id, offset).

    ``ids`` holds little-endian unsigned numbers, of 16 bits for vocabularies
    of up to 65,536 ids and of 32 bits for larger ones.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    id_bytes = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    return pack(token_pieces(documents, definition, id_bytes=id_bytes))


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(tokenizer, encoding="utf-8") as file:
        pieces = token_pieces(read_documents(spark, folder), file.read())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
