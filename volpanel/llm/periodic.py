"""Passages that repeat themselves: periodic runs of words, found in a grammar of the text.

Re-Pair turns the words of many documents into a grammar: again and again, the
pairs of neighbouring symbols that occur most often become new symbols, until
none occurs twice.  What is left of each document is then joined two by two.
A run of words with a period lies across the middle of exactly one symbol's
text, that of the smallest symbol that holds all of it.  So each symbol is
searched once, around its middle only, and what is found there holds wherever
the symbol stands.  Finds that go on beyond their symbol are parts of a longer
one, and only the maximal ones are kept.

Everything works on arrays over a few hundred thousand words at a time, so the memory that a
task needs depends on its longest document only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volpanel.llm.tables import text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 24
MIN_PERIODS = 3
#: Bytes of text that share a grammar, unless one document has more.
GRAMMAR_BYTES = 2_000_000
#: A run reaches this far beyond a period on one side of the middle at least, for the two limits above.
SHARED = MIN_WORDS // 2 - MIN_WORDS // MIN_PERIODS
#: Candidate periods compared at a time.
CANDIDATES = 2_000_000
#: Two primes under 2^31 and a base for each, for hashes of passages.
HASHES = ((2147483647, 1103515245), (2147483629, 1812433253))


# -- the grammar --------------------------------------------------------------------

class Grammar:
    """The symbols over ``words`` (numbers), with the places where each stands.

    ``starts`` says where the documents begin; no symbol crosses from one to the
    next.  By symbol: ``first``, a place where it stands, ``middle``, the words
    of its left part, and ``size``, all its words.  ``symbol`` and ``place`` list
    all occurrences by symbol.  Symbols too short for a run are left out.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        self.made: list[tuple[np.ndarray, ...]] = []
        self.n = 0
        left = self._halve(*self._repair(words, starts), starts)
        assert not left
        made = [np.concatenate(x) for x in zip(*self.made)] if self.made else [np.zeros(0, np.int64)] * 4
        symbol, place, middle, size = (x[made[3] >= MIN_WORDS] for x in made)
        order = np.argsort(symbol, kind="stable")
        distinct, at, self.symbol = np.unique(symbol[order], return_index=True, return_inverse=True)
        self.place = place[order]
        self.first, self.middle, self.size = self.place[at], middle[order][at], size[order][at]

    def _repair(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace repeated pairs until there are none; the place and size of each symbol that is left."""
        symbol, place, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
        # Whether a symbol may be joined to the next one.
        open_ = np.ones(len(words), bool)
        open_[np.append(starts[1:], len(words))[starts < len(words)] - 1] = False
        base = int(words.max(initial=0)) + 1
        radix, self.n = base + 2 * len(words) + 1, base
        known, named = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            at = np.flatnonzero(open_)
            pairs, kind, count = np.unique(symbol[at] * radix + symbol[at + 1] if len(at) else at,
                                           return_inverse=True, return_counts=True)
            where = np.searchsorted(known, pairs)
            is_known = np.append(known, -1)[where] == pairs
            worth = (count > 1) | is_known
            # A pair that occurs once will never be part of a repeated one.
            open_[at[~worth[kind]]] = False
            alone = ~open_ & ~np.append(False, open_[:-1])
            done.append((place[alone], size[alone]))
            if not worth.any():
                break
            rank = np.empty(len(pairs), np.int64)
            rank[np.argsort(count, kind="stable")] = np.arange(1, len(pairs) + 1)
            height = np.zeros(len(symbol), np.int64)
            height[at] = np.where(worth, rank, 0)[kind]
            which = np.zeros(len(symbol), np.int64)
            which[at] = kind
            # Of overlapping pairs the most frequent is joined; of a symbol in a row, every second one.
            begins = np.flatnonzero(np.append(True, height[1:] != height[:-1]))
            level = height[begins]
            peak = (level > np.append(0, level[:-1])) & (level > np.append(level[1:], 0))
            stretch = np.diff(np.append(begins, len(height)))
            offset = np.arange(len(height)) - np.repeat(begins, stretch)
            chosen = np.flatnonzero(np.repeat(peak, stretch) & (offset % 2 == 0))
            names = np.full(len(pairs), -1)
            names[is_known] = named[where[is_known]]
            new = np.unique(which[chosen])
            new = new[names[new] < 0]
            names[new] = self.n + np.arange(len(new))
            self.n += len(new)
            slots = np.searchsorted(known, pairs[new])
            known, named = np.insert(known, slots, pairs[new]), np.insert(named, slots, names[new])
            symbol[chosen] = names[which[chosen]]
            self.made.append((symbol[chosen], place[chosen], size[chosen], size[chosen] + size[chosen + 1]))
            size[chosen] += size[chosen + 1]
            open_[chosen] = open_[chosen + 1]
            stays = ~alone
            stays[chosen + 1] = False
            symbol, place, size, open_ = symbol[stays], place[stays], size[stays], open_[stays]
        place, size = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return place[order], size[order]

    def _halve(self, place: np.ndarray, size: np.ndarray, starts: np.ndarray) -> int:
        """Join what is left of each document two by two, until it is one symbol."""
        while True:
            document = np.searchsorted(starts, place, "right")
            begins = np.flatnonzero(np.append(True, document[1:] != document[:-1])[:len(document)])
            index = np.arange(len(place)) - np.repeat(begins, np.diff(np.append(begins, len(place))))
            left = np.flatnonzero((index % 2 == 0)[:-1] & (document[1:] == document[:-1]))
            if not len(left):
                return 0
            self.made.append((self.n + np.arange(len(left)), place[left], size[left], size[left] + size[left + 1]))
            self.n += len(left)
            size[left] += size[left + 1]
            place, size = np.delete(place, left + 1), np.delete(size, left + 1)


# -- runs ---------------------------------------------------------------------------

class _Passages:
    """Tells equal passages of ``words`` by two hashes of 31 bits."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in HASHES:
            p = np.uint64(prime)
            powers = np.ones(len(words) + 1, np.uint64)
            known = 1
            while known < len(powers):
                more = min(known, len(powers) - known)
                powers[known:known + more] = powers[:more] * np.uint64(pow(base, known, prime)) % p
                known += more
            values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(base ^ 0x5BD1E995) % p
            self.tables.append((p, powers, np.append(np.uint64(0), np.cumsum(values * powers[:-1] % p) % p)))

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the n words from a on are those from b on; a is before b."""
        same = np.ones(len(a), bool)
        for p, powers, sums in self.tables:
            left, right = (sums[a + n] + p - sums[a]) % p, (sums[b + n] + p - sums[b]) % p
            same &= left * powers[b - a] % p == right
        return same

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from a and b on (or, if ``back``, before them) are equal, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            n = (low + high + 1) // 2
            same = self.equal(a - n, b - n, n) if back else self.equal(a, b, n)
            low, high = np.where(same, n, low), np.where(same, high, n - 1)
        return low


def _candidates(words: np.ndarray, grammar: Grammar) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(symbol, a, period): places a where a few words by the symbol's middle occur again a period later."""
    n = len(words)
    grams = words.astype(np.uint64)
    for k in range(1, SHARED):
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[k:].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    changed = np.append(False, grams[order][1:] != grams[order][:-1])[:len(order)]
    listed = np.cumsum(changed) * n + order
    of_place = np.empty(len(order), np.int64)
    of_place[order] = listed
    first, end = grammar.first, grammar.first + grammar.size
    middle, longest = first + grammar.middle, grammar.size // MIN_PERIODS
    for back in (False, True):
        side = grammar.middle if back else grammar.size - grammar.middle
        symbol = np.flatnonzero(side >= MIN_WORDS // 2)
        at = middle[symbol] - (SHARED if back else 0)
        here = np.searchsorted(listed, of_place[at])
        if back:
            low, high = np.searchsorted(listed, of_place[at] - at + np.maximum(first[symbol], at - longest[symbol])), here
        else:
            low = here + 1
            high = np.searchsorted(listed, of_place[at] - at + np.minimum(end[symbol] - SHARED, at + longest[symbol]), "right")
        many = np.maximum(high - low, 0)
        cuts = np.flatnonzero(np.diff(np.cumsum(many) // CANDIDATES)) + 1
        for part in np.split(np.arange(len(symbol)), cuts):
            m = many[part]
            other = order[np.arange(m.sum()) + np.repeat(low[part] - np.cumsum(m) + m, m)]
            own = np.repeat(at[part], m)
            yield np.repeat(symbol[part], m), np.minimum(own, other), np.abs(own - other)


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all maximal runs, by start and period; ``starts`` says where documents begin."""
    if len(words) < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    grammar, passages = Grammar(words, starts), _Passages(words)
    found = [np.zeros((0, 4), np.int64)]
    for symbol, a, period in _candidates(words, grammar):
        first, end = grammar.first[symbol], (grammar.first + grammar.size)[symbol]
        begin = a - passages.shared(a, a + period, a - first, back=True)
        stop = a + period + passages.shared(a, a + period, end - a - period, back=False)
        is_run = stop - begin >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([symbol, begin - first, stop - first, period], axis=1)[is_run])
    # A stretch also repeats after each multiple of its period; the smallest counts.
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[:len(runs)]]
    low, high = np.searchsorted(grammar.symbol, runs[:, 0]), np.searchsorted(grammar.symbol, runs[:, 0], "right")
    many = high - low
    place = grammar.place[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
    start, end, period = (np.repeat(runs[:, k], many) for k in (1, 2, 3))
    start, end = start + place, end + place
    document = np.searchsorted(starts, start, "right")
    lower, upper = starts[document - 1], np.append(starts, len(words))[document]
    padded = np.append(words, -1)
    ends_there = ((start == lower) | (words[start - 1] != words[start - 1 + period])) & (
        (end == upper) | (padded[end] != words[end - period]))
    return np.unique(np.stack([start, period, end], axis=1)[ends_there], axis=0)[:, [0, 2, 1]]


def with_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed): each text's periodic runs, and the text with one period left of each.

    A run (start, length, period), counted in words from 0, is at least 24
    words and three periods long.  ``collapsed`` joins the words that stay by one
    space.  Null and empty texts have no runs and collapse to an empty one.
    Repeated rows are searched one by one, other columns aren't read, and an empty table gives an
    empty result.
    """
    def searched(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [body.as_buffer().to_pybytes().split() for body in part["text"]]
        starts = np.cumsum([0, *map(len, texts)])
        codes: dict[bytes, int] = {}
        numbers = [codes.setdefault(word, len(codes)) for body in texts for word in body]
        runs = find_runs(np.array(numbers, dtype=np.int64), starts[:-1])
        of_text = np.searchsorted(starts, runs[:, 0], "right") - 1
        offsets = np.searchsorted(of_text, np.arange(len(texts) + 1))
        for i in np.unique(of_text).tolist():
            stays = np.ones(len(texts[i]), bool)
            for start, end, period in (runs[offsets[i]:offsets[i + 1]] - [starts[i], starts[i], 0]).tolist():
                stays[start + period:end] = False
            texts[i] = [texts[i][k] for k in np.flatnonzero(stays).tolist()]
        columns = (runs[:, 0] - starts[of_text], runs[:, 1] - runs[:, 0], runs[:, 2])
        listed = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [part["key"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed),
             pa.array([b" ".join(body) for body in texts], pa.binary()).cast(pa.string())], [key, "runs", "collapsed"])

    def all_searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(body.as_buffer() or b"") for body in batch["text"]])
            cuts = np.flatnonzero(np.diff(sizes // GRAMMAR_BYTES)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if high > low:
                    yield searched(batch.slice(low, high - low))

    rows = documents.select(F.col(key).alias("key"), text_of(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(all_searched, f"`{key}` {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                                         "collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods, and digests of all runs and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run"))))["run"]
    found = with_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                        F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
