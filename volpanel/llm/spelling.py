"""Spelling variants: corpus words one letter apart, found with k-d trees over letter counts.

A word's letter counts are a point.  Inserting or deleting a letter moves it by
1, replacing one by 2 at most (sum of absolute differences), so a word's
neighbours lie in a small ball.  Words of each length have a tree of their own; a
search goes down it, adds up how far each box is from the word and leaves out
the boxes beyond the ball.  What remains is compared letter by letter.

The upper levels of the trees, fitted on a bounded sample, cut the points into cells
that are dealt over tasks.  A word lives in one cell and is sent to every other
cell that its ball reaches; each task builds the lower levels for its own cell.
A task returns one row per word at most, whatever the number of its neighbours.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volpanel.llm.tables import keep_table, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word is a variant of a neighbour that is at least this many times as frequent.
TIMES_AS_FREQUENT = 10
#: Words in a cell, on average.
CELL_WORDS = 20_000
#: Words that the upper levels of the trees are fitted on, on average.
SAMPLE_WORDS = 100_000
#: Words in a leaf of a task's own tree.
LEAF_WORDS = 24
#: Pairs that a task compares at a time.
PAIRS = 500_000
#: Different words that a task counts before it passes them on.
COUNTED = 500_000
#: a to z, then the code points U+00C0 to U+00FF.
LETTERS = 26 + 64
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))


# -- words --------------------------------------------------------------------------

def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of the runs of Latin letters in all texts, A-Z lower-cased; null texts have none.

    Words under ``MIN_LETTERS`` letters or ``MIN_COUNT`` occurrences are left out.
    """
    # In UTF-8 the letters from U+00C0 to U+00FF are C3 and a second byte.
    runs = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % MIN_LETTERS)
    lowered = bytes.maketrans(UPPER, LOWER)

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for body in batch["text"]:
                seen.update(runs.findall(body.as_buffer().to_pybytes().translate(lowered)))
                if len(seen) > COUNTED:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    partial = documents.select(text_of(text).cast("binary").alias("text")).mapInArrow(counted, "word binary, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT).select(
        F.col("word").cast("string").alias("word"), "n")


def letters_of(words: list[str]) -> np.ndarray:
    """The letters of equally long words, a row each, as numbers below ``LETTERS``."""
    points = np.array(words).view(np.uint32).reshape(len(words), -1)
    return np.where((points >= 97) & (points < 123), points - 97, 26 + (points & 63)).astype(np.uint8)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row (255 at most, which only makes distances smaller)."""
    counts = np.zeros((len(letters), LETTERS), np.uint8)
    row = np.arange(len(letters))
    for column in letters.T:
        counts[row, column] += counts[row, column] < 255
    return counts


# -- trees --------------------------------------------------------------------------

class KdTree:
    """Boxes of points with few values per axis, halved along the axis that varies most.

    ``leaves`` lists each leaf's rows.  Points that are all equal share a leaf,
    however many they are.  Boxes are shrunk to their points, or, if ``whole``,
    they fill the whole space, so that any other point lies in exactly one leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: float, whole: bool = False):
        self.leaves: list[np.ndarray] = []
        #: By node: its axis (-1: a leaf), two children, and on that axis the sides of its box and of theirs.
        nodes: list[tuple] = [()]
        sides = np.repeat([[0], [255]], points.shape[1], axis=1)
        stack = [(0, np.arange(len(points)), sides)]
        while stack:
            node, rows, sides = stack.pop()
            own = points[rows]
            if len(rows) <= leaf_size or (own == own[0]).all():
                nodes[node] = (-1, len(self.leaves), *[0] * 7)
                self.leaves.append(rows)
                continue
            axis = int(own.std(axis=0, dtype=np.float32).argmax())
            values = own[:, axis].astype(np.int64)
            cut = min(int(np.median(values)), int(values.max()) - 1)
            left = values <= cut
            low, high = sides[:, axis]
            parts = [(low, cut), (cut + 1, high)] if whole else [(values[x].min(), values[x].max()) for x in (left, ~left)]
            nodes[node] = (axis, len(nodes), len(nodes) + 1, low, high, *parts[0], *parts[1])
            for part, box in zip((left, ~left), parts):
                inner = sides.copy()
                inner[:, axis] = box
                stack.append((len(nodes), rows[part], inner))
                nodes.append(())
        self.nodes = np.array(nodes, dtype=np.int64).T

    def near(self, points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf whose box is within ``distance`` of the row's point."""
        axis, left, right, low, high, left_low, left_high, right_low, right_high = self.nodes
        row = np.arange(len(points))
        node, far = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        found = []
        while len(row):
            leaf = axis[node] < 0
            found.append((row[leaf], left[node[leaf]]))
            row, node, far = row[~leaf], node[~leaf], far[~leaf]
            value = points[row, axis[node]].astype(np.int64)

            def outside(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return np.maximum(a[node] - value, 0) + np.maximum(value - b[node], 0)

            before = far - outside(low, high)
            to_left, to_right = before + outside(left_low, left_high), before + outside(right_low, right_high)
            a, b = to_left <= distance, to_right <= distance
            row, node, far = (np.concatenate([row[a], row[b]]), np.concatenate([left[node[a]], right[node[b]]]),
                              np.concatenate([to_left[a], to_right[b]]))
        return np.concatenate([r for r, _ in found] or [row]), np.concatenate([x for _, x in found] or [row])


# -- neighbours ---------------------------------------------------------------------

def packed(letters: np.ndarray) -> np.ndarray:
    """Eight letters to a number: a column for each word, with as many rows as its letters need."""
    room = -letters.shape[1] % 8
    return np.ascontiguousarray(np.pad(letters, ((0, 0), (0, room))).view("<u8").T)


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the ``packed`` words of each column differ in one letter."""
    low = np.uint64(0x7F7F7F7F7F7F7F7F)
    # Letters are under 128, so adding 127 sets the high bit of just those that differ.
    changed = np.bitwise_count(((a ^ b) + low) & ~low)
    return (changed[0] if len(changed) == 1 else changed.sum(axis=0)) == 1


def one_deleted(longer: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``longer`` becomes that of ``b`` when it loses one letter."""
    # The first letters agree up to the deleted one, the others are one place further on.
    head = np.logical_and.accumulate(longer[:, :-1] == b, axis=1)
    tail = np.logical_and.accumulate((longer[:, 1:] == b)[:, ::-1], axis=1)[:, ::-1]
    ones = np.ones((len(b), 1), bool)
    return (np.hstack([ones, head]) & np.hstack([tail, ones])).any(axis=1)


def neighbours(tree: KdTree, residents: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(visitor, resident) rows one letter apart; visitors are as long as the residents or one letter longer."""
    alike = residents.shape[1] == visitors.shape[1]
    packed_residents, packed_visitors = packed(residents), packed(visitors)
    # A deletion leaves one half as it is, which tells nearly all other pairs by a single number.
    half = min(residents.shape[1] // 2, 8)
    heads, tails = ([packed(x[:, part])[0] for x in (visitors, residents)] for part in (slice(half), slice(-half, None)))
    sizes = np.array([len(x) for x in tree.leaves])
    members, starts = np.concatenate(tree.leaves), np.cumsum(sizes) - sizes
    for low in range(0, len(visitors), 20_000):
        row, leaf = tree.near(letter_counts(visitors[low:low + 20_000]), 2 if alike else 1)
        ends = np.cumsum(sizes[leaf])
        cuts = np.searchsorted(ends, np.arange(PAIRS, ends[-1] if len(ends) else 0, PAIRS), "right")
        for rows, leaves in zip(np.split(row + low, cuts), np.split(leaf, cuts)):
            n = sizes[leaves]
            visitor = np.repeat(rows, n)
            resident = members[np.arange(n.sum()) + np.repeat(starts[leaves] - np.cumsum(n) + n, n)]
            if alike:
                near = one_replaced(packed_visitors[:, visitor], packed_residents[:, resident])
            else:
                some = (heads[0][visitor] == heads[1][resident]) | (tails[0][visitor] == tails[1][resident])
                visitor, resident = visitor[some], resident[some]
                near = one_deleted(visitors[visitor], residents[resident])
            yield visitor[near], resident[near]


class _Best:
    """For each word of a list in order of preference: its neighbours' number and the best of them."""

    def __init__(self, size: int, others: pa.Table):
        self.others, self.n, self.best = others, np.zeros(size, np.int64), np.full(size, others.num_rows)

    def add(self, own: np.ndarray, other: np.ndarray) -> None:
        self.n += np.bincount(own, minlength=len(self.n))
        np.minimum.at(self.best, own, other)

    def rows(self, words: pa.Table) -> pa.Table:
        some = np.flatnonzero(self.n)
        form = self.others.take(pa.array(self.best[some]))
        return pa.table({"word": words["word"].take(pa.array(some)), "n_near": pa.array(self.n[some]),
                         "less": pa.array(-form["n"].to_numpy()), "form": form["word"]})


def _cell_neighbours(cell: pa.Table) -> pa.Table:
    """(word, n_near, less, form) of a cell's residents and visitors; ``less`` is the form's negative count."""
    cell = cell.sort_by([("n", "descending"), ("word", "ascending")])
    kind, size = cell["kind"].to_numpy(), cell["length"][0].as_py()
    home, equal, longer = (cell.filter(pa.array(x)) for x in (kind == 0, kind < 2, kind == 2))
    nothing = _Best(0, home).rows(home)
    if not home.num_rows:
        return nothing
    residents = letters_of(home["word"].to_pylist())
    tree = KdTree(letter_counts(residents), LEAF_WORDS)
    found = [nothing]
    if equal.num_rows:
        best = _Best(equal.num_rows, home)
        for a, b in neighbours(tree, residents, letters_of(equal["word"].to_pylist())):
            best.add(a, b)
        found.append(best.rows(equal))
    if longer.num_rows:
        best, back = _Best(longer.num_rows, home), _Best(home.num_rows, longer)
        for a, b in neighbours(tree, residents, letters_of(longer["word"].to_pylist())):
            best.add(a, b)
            back.add(b, a)
        found += [best.rows(longer), back.rows(home)]
    return pa.concat_tables(found)


def upper_trees(words: DataFrame) -> dict[int, KdTree]:
    """By word length: a tree whose leaves hold about ``CELL_WORDS`` of the words; fitted on a sample of them."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    every = max(1, sum(sizes.values()) // SAMPLE_WORDS)
    sample: dict[int, list[str]] = {}
    for r in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("length", "word").collect():
        sample.setdefault(r["length"], []).append(r["word"])
    return {length: KdTree(letter_counts(letters_of(sample[length])) if length in sample else np.zeros((0, LETTERS), np.uint8),
                           max(1, CELL_WORDS * len(sample.get(length, ())) / n), whole=True) for length, n in sizes.items()}


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form): each word's number of neighbours and the most frequent one.

    ``words`` has (word, n), each word once.  Of equally frequent neighbours
    the first in code-point order counts.  Words without neighbours are left out.
    """
    sized = words.select("word", "n", F.char_length("word").alias("length"))
    trees = upper_trees(sized)
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own cell (kind 0), to others that it may have neighbours in (1), and to those of shorter words (2)."""
        for batch in batches:
            length = batch["length"].to_numpy()
            for size in np.unique(length).tolist():
                own = batch.filter(pa.array(length == size))
                counts = letter_counts(letters_of(own["word"].to_pylist()))
                for target, distance in ((size, 2), (size - 1, 1)):
                    tree = shared.value.get(target)
                    if tree is None:
                        continue
                    row, cell = tree.near(counts, distance)
                    kind = np.full(len(row), 2 if target < size else 1)
                    if target == size:
                        home = np.empty(len(counts), np.int64)
                        home.put(*tree.near(counts, 0))
                        kind[cell == home[row]] = 0
                    yield pa.RecordBatch.from_arrays(
                        [own["word"].take(pa.array(row)), own["n"].take(pa.array(row)), pa.array(np.full(len(row), target), pa.int32()),
                         pa.array(cell), pa.array(kind, pa.int32())], ["word", "n", "length", "cell", "kind"])

    cells = sized.mapInArrow(sent, "word string, n bigint, length int, cell bigint, kind int").groupBy("length", "cell")
    found = cells.applyInArrow(_cell_neighbours, "word string, n_near bigint, less bigint, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def followed(links: DataFrame) -> DataFrame:
    """(word, root) for each row of ``links`` (word, form): the end of the chain of forms.

    Every pass doubles the steps taken; chains are short, as each form is
    several times as frequent as the one before.
    """
    roots = keep_table(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep_table(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """The corpus's words with their more frequent spellings: (word, form, root, n, n_near, form_n).

    ``form`` is the most frequent word one letter apart, if it is ten times as
    frequent as the word; ``root`` is where following the forms ends (the word
    itself without a form).  Only the texts' column is read, so other columns
    may have any name.  Repeated rows count each time; null and empty texts have
    no words, and an empty table gives an empty result.
    """
    words = keep_table(word_counts(documents, text), "words")
    near = near_words(words)
    is_variant = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    judged = keep_table(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("form")).alias("form"),
        F.when(is_variant, F.col("form_n")).alias("form_n")), "near-words")
    return judged.join(followed(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
