"""Encoding texts into SentencePiece ids and back, by batched Viterbi.

Texts are cut before their spaces, where no piece of the model begins earlier,
and each distinct word is encoded once.  Words of equal length advance
together: all their substrings of one length are hashed at once and looked up
among the sorted hashes of the pieces, and at each character the best way to
arrive there is one vectorised maximum, whose choice is kept for the way back.
Characters that no piece covers become the pieces of their bytes.

Unigram models bring log probabilities.  The scores of a merge model are only
ranks; they are read as the log frequencies that Zipf's law gives those ranks.
So ids from a merge model's file decode exactly but aren't always the ones that
its merges would have made.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volpanel.llm.encoder import WordTable, in_one_array
from volpanel.llm.tables import read_documents, text_of, worker_state

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CHUNK = re.compile(r" *[^ ]+| +$")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a hash that index the table of hashes in use, which spares most searches.
FILTER_BITS = 21
#: Characters of words that advance together at most.
BLOCK_CHARS = 1_000_000
UNKNOWN_PENALTY = 10.0


class PieceCoder:
    """Viterbi encoder and decoder for the pieces of a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        self.byte_ids = np.zeros(256, np.int32)
        normal = [i for i in ids if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i))]
        texts = [loaded.id_to_piece(i) for i in ids]
        spelled = [b""] * len(texts)
        for i in ids:
            if loaded.is_byte(i):
                value = int(texts[i][3:5], 16)
                self.byte_ids[value], spelled[i] = i, bytes([value])
        for i in normal:
            spelled[i] = texts[i].replace(SPACE, " ").encode()
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.ends = np.concatenate([[0], np.cumsum([len(b) for b in spelled])])
        scores = np.array([loaded.get_score(i) for i in normal])
        if np.all(scores == np.round(scores)):
            scores = -np.log(2 - scores)
        self.longest = max(len(texts[i]) for i in normal)
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, HASH_BASE)]), dtype=np.uint64)
        keys = np.array([self._prefixes(np.array([[ord(c) for c in texts[i]]], np.uint64))[0, -1] for i in normal], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores, self.key_ids = keys[order], scores[order], np.array(normal, np.int32)[order]
        self.in_use = np.zeros(1 << FILTER_BITS, bool)
        self.in_use[keys >> np.uint64(64 - FILTER_BITS)] = True
        self.unknown = scores.min() - UNKNOWN_PENALTY
        self.table = WordTable(self._encode_new)

    def _prefixes(self, chars: np.ndarray) -> np.ndarray:
        """Hashes of the first 0, 1, 2, ... characters of each row."""
        hashes = np.zeros((chars.shape[0], chars.shape[1] + 1), np.uint64)
        for k in range(chars.shape[1]):
            hashes[:, k + 1] = hashes[:, k] * HASH_BASE + chars[:, k] + np.uint64(1)
        return hashes

    def _substrings(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece that starts at each character and has ``size``; -inf where there is none."""
        own = hashes[:, size:] - hashes[:, :-size] * self.powers[size]
        score, piece = np.full(own.shape, -np.inf), np.full(own.shape, -1, np.int32)
        likely = np.nonzero(self.in_use[own >> np.uint64(64 - FILTER_BITS)])
        wanted = own[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        hit = self.keys[at] == wanted
        where = likely[0][hit], likely[1][hit]
        score[where], piece[where] = self.scores[at[hit]], self.key_ids[at[hit]]
        return score, piece

    def _viterbi(self, words: list[str]) -> list[list[int]]:
        """The best ids of words of one length."""
        n, size = len(words), len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(n, size)
        hashes, longest = self._prefixes(chars.astype(np.uint64)), min(self.longest, size)
        found = [self._substrings(hashes, k) for k in range(1, longest + 1)]
        found[0][0][found[0][1] < 0] = self.unknown
        best, taken = np.zeros((n, size + 1)), np.zeros((n, size + 1), np.int64)
        for end in range(1, size + 1):
            ways = np.stack([best[:, end - k] + found[k - 1][0][:, end - k] for k in range(1, min(end, longest) + 1)])
            taken[:, end] = ways.argmax(axis=0) + 1
            best[:, end] = ways.max(axis=0)
        result: list[list[int]] = [[] for _ in words]
        row, end = np.arange(n), np.full(n, size)
        pieces = np.full((n, size), -2, np.int32)
        ids = np.stack([np.pad(f[1], ((0, 0), (0, k)), constant_values=-1) for k, f in enumerate(found)])
        while len(row):
            step = taken[row, end]
            end = end - step
            pieces[row, end] = ids[step - 1, row, end]
            row, end = row[end > 0], end[end > 0]
        for k, own in enumerate(pieces):
            result[k] = own[own != -2].tolist()
        for k in np.flatnonzero((pieces == -1).any(axis=1)):
            spelled = [(int(p), words[k][c]) for c, p in enumerate(pieces[k]) if p != -2]
            result[k] = [i for p, c in spelled for i in ([p] if p >= 0 else self.byte_ids[list(c.encode())].tolist())]
        return result

    def _encode_new(self, keys: list) -> tuple[np.ndarray, np.ndarray]:
        words = [SPACE + key if isinstance(key, str) else key[0].replace(" ", SPACE) for key in keys]
        found: list[list[int]] = [[] for _ in words]
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            size = sizes[same[0]] if len(same) else 0
            block = max(1, BLOCK_CHARS // max(1, size))
            for some in (same[k:k + block] for k in range(0, len(same) if size else 0, block)):
                for k, ids in zip(some, self._viterbi([words[k] for k in some])):
                    found[k] = ids
        return in_one_array(found)

    @staticmethod
    def _keys(text: str) -> list:
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [(chunk,) for chunk in CHUNK.findall(" " + text)]
        return text.split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text starts (one more entry than texts)."""
        return self.table.lookup(map(self._keys, texts))

    def decode(self, ids: np.ndarray) -> str:
        """The text of one text's ids, without the space put before it."""
        sizes = self.ends[ids + 1] - self.ends[ids]
        after = np.cumsum(sizes)
        at = np.repeat(self.ends[ids] - (after - sizes), sizes) + np.arange(after[-1] if len(after) else 0)
        return self.spelled[at].tobytes()[1:].decode("utf-8", "replace")


def _worker_coder(model: bytes) -> PieceCoder:
    state = worker_state("pieces")
    if getattr(state, "model", None) != model:
        state.model, state.coder = model, PieceCoder(model)
    return state.coder


def with_pieces(rows: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``rows`` with the piece ids of ``text`` as an array of ints; a null text has none."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in rows.columns if c != ids]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(shared.value)
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                values, starts = coder.encode([t or "" for t in part[text].to_pylist()])
                found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], found], [*kept, ids])

    return rows.select(*kept).mapInArrow(encoded, rows.select(*kept).schema.add(ids, T.ArrayType(T.IntegerType())))


def with_text(rows: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that the piece ids spell; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in rows.columns if c != text]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(shared.value)
        for batch in batches:
            texts = [coder.decode(own.values.to_numpy()) if own.is_valid else "" for own in batch[ids]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(texts, pa.string())], [*kept, text])

    return rows.select(*kept).mapInArrow(decoded, rows.select(*kept).schema.add(text, T.StringType()))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether they decode to exactly its text.

    ``model`` is a SentencePiece model file, by default the one of that name in TOKENIZER_DIR.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        content = file.read()
    rows = read_documents(spark, folder).select("doc_id", text_of().alias("text"))
    both = with_text(with_pieces(rows, content), content)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                       (F.col("decoded") == F.col("text")).alias("decodes_exactly"))
