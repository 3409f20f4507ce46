"""Periodic runs, spelling variants, benchmark passages and even shards against plain versions; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from volpanel.llm import decontamination, periodic, shards, spelling

DOCUMENTS = "doc_id bigint, text string, items string, runs string, word string"


def rows_of(texts):
    """Documents with a repeated row and columns named like the jobs' own."""
    rows = [(k, text, "i", "r", "w") for k, text in enumerate(texts)]
    return rows + rows[-1:]


# -- periodic runs --------------------------------------------------------------------

def plain_runs(words):
    """All (start, length, period), by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((*key, period) for key, period in found.items())


def test_runs_equal_a_plain_search():
    draw = random.Random(4)
    for _ in range(60):
        texts = []
        for _ in range(draw.randrange(1, 5)):
            letters, text = draw.choice([1, 2, 3, 40]), []
            while len(text) < draw.randrange(250):
                text += [draw.randrange(letters) for _ in range(draw.randrange(1, 25))] * draw.choice([1, 1, 3, 8])
            texts += [text] * draw.choice([1, 1, 2])
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        got = periodic.find_runs(np.array(sum(texts, []), dtype=np.int64), starts).tolist()
        assert got == [[a + s, a + s + n, p] for a, text in zip(starts.tolist(), texts) for s, n, p in plain_runs(text)]


def test_collapsed_texts_keep_one_period(spark):
    loop = "one two\tthree four "
    texts = [None, "", " \n", "short", loop * 5, loop * 6, "a " + loop * 9 + "five z", "la " * 30_000, "la la " * 11]
    got = sorted(tuple(r) for r in periodic.with_runs(spark.createDataFrame(rows_of(texts), DOCUMENTS).repartition(3)).collect())
    assert len(got) == len(texts) + 1 and got[-1] == got[-2]
    runs = {key: [tuple(r) for r in found] for key, found, _ in got}
    collapsed = {key: text for key, _, text in got}
    assert not any(runs[k] for k in (0, 1, 2, 3, 4, 8)) and runs[5] == [(0, 24, 4)]
    assert runs[6] == [(1, 36, 4)] and collapsed[6] == "a one two three four five z"
    assert runs[7] == [(0, 30_000, 1)] and collapsed[7] == "la"
    assert (collapsed[0], collapsed[3]) == ("", "short")
    assert periodic.with_runs(spark.createDataFrame([], DOCUMENTS)).collect() == []


# -- spelling variants ----------------------------------------------------------------

def plain_variants(texts):
    counts = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    around = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in around.items() if xs}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}
    result = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        result.append((w, form.get(w), root, n, len(around[w]), counts.get(form.get(w))))
    return sorted(result, key=str)


@pytest.mark.parametrize("cell_words", [20_000, 15])
def test_variants_equal_a_plain_search(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    draw = random.Random(8)
    words = ["".join(draw.choice(["an", "en", "th", "é", "o", "rs"]) for _ in range(draw.randrange(4, 8))) for _ in range(60)]
    words += ["x" * 300, "x" * 301, "ÀÉÎÕÜßÿ", "Library", "librarx", "librarxx"]
    texts = [None, "", "12 34"]
    for word in words:
        at = draw.randrange(len(word))
        changed = [word, word[:at] + word[at + 1:], word[:at] + "q" + word[at:], word[:at] + "q" + word[at + 1:]]
        texts += [f"{w.capitalize()}-" * draw.choice([1, 2, 3, 25, 400]) for w in changed]
    rows = rows_of(texts)
    got = [tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, DOCUMENTS)).collect()]
    expected = plain_variants([r[1] for r in rows])
    assert sorted(got, key=str) == expected
    assert any(r[1] for r in expected) and any(r[2] != (r[1] or r[0]) for r in expected)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCUMENTS)).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame(rows_of([None, "too few"]), DOCUMENTS)).collect() == []


# -- benchmark passages ---------------------------------------------------------------

def plain_hits(texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    result = []
    for key, text in texts:
        body, hit, found = words(text), set(), set()
        for item, passage in items:
            own = words(passage)
            n = min(10, len(own))
            for i in range(len(own) - n + 1 if own else 0):
                for at in range(len(body) - n + 1):
                    if body[at:at + n] == own[i:i + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        result.append((key, len(body), len(hit), sorted(found)))
    return sorted(result)


def test_passages_equal_a_plain_search(spark):
    draw = random.Random(6)
    prose = [" ".join(draw.choice(["the", "Of", "sea", "Éa", "éa", "x9", "日本"]) for _ in range(n)) for n in (4, 9, 10, 11, 30, 60)]
    items = [*enumerate([*prose, prose[3], None, "", "...", "rare", "Two words", "Now three words"]), (3, "an item twice")]
    texts = [None, "", "!", "RARE", "two", "two, words", "now three", "words now three WORDS", "an item", "É" + prose[0], "the sea " * 20_000]
    for _ in range(40):
        passage = draw.choice(prose).split()
        a = draw.randrange(len(passage))
        texts.append(" ".join(["start", *passage[a:a + draw.randrange(30)], "the", "sea", *draw.choice(prose).split()]).upper().replace("É", draw.choice("Éé")))
    rows = rows_of(texts)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.contaminated_words(spark.createDataFrame(rows, DOCUMENTS).repartition(4), benchmark).collect()
    got = sorted((r["row"]["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"])) for r in found)
    expected = plain_hits([r[:2] for r in rows], items)
    assert got == expected and 5 < sum(r[2] > 0 for r in expected) < len(expected)


def test_passages_of_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    documents = spark.createDataFrame(rows_of(["some words"]), DOCUMENTS)
    clean = decontamination.contaminated_words(documents, nothing).collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in clean] == [(2, 0, [])] * 2
    assert decontamination.contaminated_words(documents.limit(0), spark.createDataFrame([(1, "a b c")], nothing.schema)).collect() == []


# -- shards with a large group ---------------------------------------------------------

@pytest.mark.parametrize("hot", [0, 40, 99])
def test_a_large_group_leaves_no_shard_empty(spark, hot):
    rows = [(g, 10) for g in range(100) for _ in range(500 if g == hot else 10)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "g bigint, n bigint"), "g", "n", 8).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert len(sizes) == 8 and max(sizes.values()) <= 510
    others = sorted(sizes.values())[:-1]
    assert others[-1] <= 1.5 * others[0]
