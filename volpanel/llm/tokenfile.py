"""A compact token file: frequency ranks in bytes of variable number, control bytes apart.

Ids are replaced by their rank in the corpus's frequency order, so nearly all
fit one byte.  A rank takes 1 to 4 bytes; four ranks share one control byte
with their byte counts (2 bits each).  Control and data bytes are separate
columns of a Parquet table with one row per document, in document order.
The decoder looks each control byte up in a table that says where the bytes of
its four ranks lie.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volpanel.llm.encoder import worker_encoder
from volpanel.llm.tables import (PARTITION_SHIFT, keep_table, partition_offsets, read_documents,
                                 text_of)
from volpanel.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

#: By control byte: the byte counts of its four ranks.
COUNTS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1)
#: By control byte: for the 4 x 4 bytes of four unsigned 32-bit ranks, the place among the data bytes, or -1.
PLACES = np.where(np.arange(4) < COUNTS[:, :, None],
                  (np.cumsum(COUNTS, axis=1) - COUNTS)[:, :, None] + np.arange(4), -1).reshape(256, 16)


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary array of slices of ``values`` (bytes)."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [
        None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def encode_ranks(ranks: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of each slice of ``ranks``; a slice's last group is filled up with zeros."""
    sizes = np.diff(starts)
    groups = -(-sizes // 4)
    group_starts = np.concatenate([[0], np.cumsum(groups)])
    padded = np.zeros(4 * group_starts[-1], dtype="<u4")
    padded[np.arange(len(ranks)) + np.repeat(4 * group_starts[:-1] - starts[:-1], sizes)] = ranks
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = padded.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    data_starts = np.concatenate([[0], np.cumsum(extra.astype(np.int64) + 1)])[4 * group_starts]
    return _binary(control, group_starts), _binary(data, data_starts)


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ranks of one document's control and data bytes."""
    sizes = COUNTS.sum(axis=1)[control]
    starts = np.cumsum(sizes) - sizes
    places = PLACES[control]
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    values = padded[np.where(places < 0, len(data), places + starts[:, None])]
    return values.reshape(-1).view("<u4")[:n]


def token_table(documents: DataFrame, definition: str, end: int = END_ID, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(key, ids): each text's ids and the end id, as little-endian unsigned 16- or 32-bit numbers.

    Vocabularies of up to 65,536 ids take 16 bits.  A null text is empty.
    """
    from tokenizers import Tokenizer

    width = "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, end)
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                ids, starts = encoder.encode(part["_text"].to_pylist())
                values = ids.astype(width)
                yield pa.RecordBatch.from_arrays(
                    [part[key], _binary(values.view(np.uint8), starts * values.itemsize)], [key, "ids"])

    rows = documents.select(key, text_of(text).alias("_text"))
    table = rows.mapInArrow(encoded, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids binary")
    return table.withColumn("width", F.lit(int(width[-1])))


def id_counts(tokens: DataFrame) -> DataFrame:
    """(id, n) over the whole token table; each task sends one row per id that it has seen."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for ids, width in zip(batch["ids"], batch["width"]):
                own = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}"), minlength=len(totals))
                own[:len(totals)] += totals
                totals = own
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["id", "n"])

    return tokens.select("ids", "width").mapInArrow(counted, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_file(documents: DataFrame, definition: str, path: str, end: int = END_ID,
                     key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts into a token file at ``path``: ``tokens`` in ascending key order, and ``ranks``.

    ``ranks`` lists the ids by falling frequency; it is as short as the
    vocabulary.  Rows with equal keys stay together; null keys come first.
    """
    spark = documents.sparkSession
    tokens = keep_table(token_table(documents, definition, end, key, text), "tokens")
    ranked = [r["id"] for r in id_counts(tokens).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(k, i) for k, i in enumerate(ranked)], "rank bigint, id bigint").coalesce(1).write.parquet(
        os.path.join(path, "ranks"))
    rank_of = np.zeros(max(ranked, default=0) + 1, dtype=np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    shared = spark.sparkContext.broadcast(rank_of)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                ids = [np.frombuffer(x.as_buffer(), f"<u{w.as_py()}") for x, w in zip(part["ids"], part["width"])]
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                control, data = encode_ranks(shared.value[np.concatenate(ids)], np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_arrays([part[key], pa.array(sizes), control, data],
                                                 [key, "n_tokens", "control", "data"])

    kind = documents.schema[key].dataType.simpleString()
    (tokens.repartitionByRange(key).sortWithinPartitions(key)
     .mapInArrow(coded, f"`{key}` {kind}, n_tokens bigint, control binary, data binary")
     .withColumn("position", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(os.path.join(path, "tokens")))


def read_token_file(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, position, n_tokens, ids) of a token file, the ids as little-endian unsigned 32-bit numbers."""
    ranks = spark.read.parquet(os.path.join(path, "ranks")).orderBy("rank").collect()
    shared = spark.sparkContext.broadcast(np.array([r["id"] for r in ranks], dtype="<u4"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                ids = [shared.value[decode_ranks(np.frombuffer(c.as_buffer(), np.uint8), np.frombuffer(d.as_buffer(), np.uint8),
                                                 n.as_py())].tobytes()
                       for n, c, d in zip(part["n_tokens"], part["control"], part["data"])]
                yield pa.RecordBatch.from_arrays([part[key], part["position"], part["n_tokens"], pa.array(ids, pa.binary())],
                                                 [key, "position", "n_tokens", "ids"])

    rows = spark.read.parquet(os.path.join(path, "tokens")).select(key, "position", "n_tokens", "control", "data")
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(decoded, f"`{key}` {kind}, position bigint, n_tokens bigint, ids binary")


def with_starts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``start``: the ids of all documents before, in file order."""
    sized = rows.withColumn("part", F.shiftright("position", PARTITION_SHIFT))
    before = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (sized.withColumn("inside", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
            .join(F.broadcast(partition_offsets(rows, "position", F.col("n_tokens"))), "part")
            .withColumn("start", F.col("inside") + F.col("offset")).drop("part", "inside", "offset"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Write the corpus as a token file, read it back and say where each document's ids lie.

    ``tokenizer`` is a tokenizers JSON file, by default the one of that name
    in TOKENIZER_DIR; ``path`` receives the file, by default a new folder in
    the shared checkpoint folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = path or f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-file-{uuid.uuid4().hex}"
    with open(tokenizer, encoding="utf-8") as file:
        write_token_file(read_documents(spark, folder), file.read(), path)
    digests = keep_table(read_token_file(spark, path).select(
        "doc_id", "position", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-digests")
    return with_starts(digests).select("doc_id", "start", "n_tokens", "ids_crc32")
