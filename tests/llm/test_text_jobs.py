"""The corpus jobs against plain Python versions of what they compute."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from volpanel.llm import multiset, packing, pieces, quality, shards, simhash, tokenfile
from volpanel.llm.encoder import WordEncoder


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_keep_groups_and_have_the_least_largest_size(spark, corpus, texts):
    rows = shards.document_shards(spark, corpus, 8).collect()
    assert len(rows) == len(texts)
    home = {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert home.setdefault(text, r["shard"]) == r["shard"]
    for k in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))


def test_cuts_are_optimal(spark):
    rng = np.random.default_rng(3)
    for shard_count in (2, 3, 5):
        sizes = rng.integers(1, 60, 23).tolist()
        groups = spark.createDataFrame([(s, k, int(sum(sizes[:k + 1]))) for k, s in enumerate(sizes)], "bytes long, first long, end long")
        ends = shards.even_cuts(groups, shard_count)
        largest = max(b - a for a, b in zip([0, *ends], ends))

        def needed(capacity):
            parts, room = 1, capacity
            for s in sizes:
                if s > room:
                    parts, room = parts + 1, capacity
                room -= s
            return parts
        assert ends[-1] == sum(sizes) and len(ends) <= shard_count
        assert largest == min(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shard_count)


def plain_counts(text):
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark, corpus, texts):
    for doc, r in by_id(quality.document_quality(spark, corpus)).items():
        counts = plain_counts(texts[doc] or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r["kept"] == (not r["base_failed"] and not r["broken_rules"])


def test_quality_rules_reject_symbols_and_keep_prose(spark):
    prose = "The river runs to the sea and it is calm in the morning light of the valley. "
    rows = spark.createDataFrame([(1, prose), (2, " ".join(w + "###" for w in prose.split())), (3, None)], "doc_id long, text string")
    assert [r["doc_id"] for r in quality.good_documents(rows).collect()] == [1]


def test_fingerprints_of_edited_texts(spark, corpus, texts):
    ids = sorted(texts, reverse=True)
    found = by_id(multiset.document_fingerprints(spark, corpus))
    assert len(found) == len(ids)
    for k, doc in enumerate(ids):
        own, following = texts[doc] or "", texts[ids[(k + 1) % len(ids)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        r = found[doc]
        assert r["n_chars"] == len(own) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (r["near_edited"] == 1)
    same = [d for d in ids if texts[d] == "The end."]
    assert len({found[d]["fingerprint"] for d in same}) == 1 < len(same)


def test_fingerprints_add_up_in_any_order(spark):
    rows = spark.createDataFrame([("all", "a b.\nc d.\ne f."), ("turned", "e f.\na b.\nc d."), ("part", "e f.\na b."), ("rest", "c d.")],
                                 "k string, text string")
    from pyspark.sql import functions as F
    prints = multiset.text_fingerprints(rows, "k").select("k", F.struct("n", "ones").alias("f")).groupBy().pivot(
        "k", ["all", "turned", "part", "rest"]).agg(F.first("f"))
    both = prints.select("all", "turned", multiset.combined(F.col("part"), F.col("rest")).alias("sum"),
                         multiset.combined(F.col("all"), F.col("rest"), -1).alias("less"), "part").first()
    assert both["all"] == both["turned"] == both["sum"] and both["less"] == both["part"]


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            least = min(group[b] for b, y in prints.items() if (x ^ y).bit_count() <= 3)
            if least < group[a]:
                group[a], changed = least, True
    return group


def test_near_copies_match_all_pairs(spark, corpus, texts):
    prints = {d: plain_simhash(t or "") for d, t in texts.items()}
    groups = plain_groups(prints)
    found = by_id(simhash.document_near_copies(spark, corpus))
    assert {d: (f"{x:016x}", groups[d]) for d, x in prints.items()} == {
        d: (r["fingerprint"], r["component_id"]) for d, r in found.items()}


def test_trie_join_finds_all_pairs_in_spread_subtrees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_SIZE", 20)
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 64, 150, dtype=np.uint64)
    values = np.unique(np.concatenate([seeds, seeds ^ np.uint64(1 << 63), seeds ^ np.uint64(7 << 31), seeds ^ np.uint64(15 << 3)]))
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values.view(np.int64).tolist())], "id long, fingerprint long")
    groups = plain_groups({k: int(v) for k, v in enumerate(values)})
    assert {r["id"]: r["component_id"] for r in simhash.grouped(rows, "id").collect()} == groups


def test_one_of_each_group_of_copies_stays(spark, documents, texts):
    kept = simhash.without_near_copies(documents.union(documents))
    groups = plain_groups({d: plain_simhash(t or "") for d, t in texts.items()})
    assert kept.columns == documents.columns
    assert kept.count() == len(set(groups.values()))


def test_token_file_round_trip(spark, corpus, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenfile.TOKENIZER_FILE))
    found, start = by_id(tokenfile.document_tokens(spark, corpus)), 0
    for doc in sorted(texts):
        ids = np.array(library.encode(texts[doc] or "", add_special_tokens=False).ids + [2], "<u4")
        r = found[doc]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", [tokenfile.TOKENIZER_FILE, packing.TOKENIZER_FILE])
def test_word_by_word_ids_are_those_of_whole_texts(name):
    texts = ["", " ", "  a", "a  b ", "\n x", "x \u3000y", "<|endoftext|> a<|endoftext|>b", "It's 'Sun I'LL don't",
             "\u03a3\u0391\u03a3 \u0130stanbul \u01c5 \u2167 \u00b2 \u00bd", "e\u0301te\u0301 \u00e9t\u00e9", "a\0b \x1c c", "\xa0 a",
             "\u65e5\u672c \u8a9e", "tab\t x", "A" * 5000, "the same words", "the same words"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    library, own = Tokenizer.from_str(definition), WordEncoder(definition, 7)
    for some in (texts, texts[3:8], []):
        ids, starts = own.encode(some)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
            library.encode(text, add_special_tokens=False).ids + [7] for text in some]


def test_ranks_of_every_width_survive_the_coding():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 1], np.uint32)
    starts = np.array([0, 3, 3, 9])
    control, data = tokenfile.encode_ranks(ranks, starts)
    for k in range(3):
        own = [np.frombuffer(x[k].as_py(), np.uint8) for x in (control, data)]
        assert tokenfile.decode_ranks(*own, starts[k + 1] - starts[k]).tolist() == ranks[starts[k]:starts[k + 1]].tolist()


def test_packed_pieces_cover_every_document(spark, corpus, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.document_sequences(spark, corpus).collect()
    for doc, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and (len(own) == 1) == (len(ids) <= 2048)
        assert all(r["length"] == 2048 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)
    check_places(rows, 2048)


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= capacity
    return len(sequences)


def test_packing_over_many_partitions_stays_near_the_bound(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 300)
    rows = spark.range(2000).selectExpr("id", "cast(1 + pmod(xxhash64(id), 900) as long) as length")
    packed = packing.pack(rows, capacity=1000).collect()
    counts = np.bincount([r["length"] for r in packed], minlength=1001)
    assert len(packed) == 2000 and check_places(packed, 1000) <= 1.03 * packing.lower_bound(counts)


def test_lower_bound_knows_that_large_pieces_dont_pair():
    assert packing.lower_bound(np.bincount([6, 6, 6], minlength=11)) == 3


def test_pieces_decode_and_score_best(spark, corpus, texts):
    found = by_id(pieces.document_pieces(spark, corpus))
    assert len(found) == len(texts) and all(r["decodes_exactly"] and len(r["ids"]) == r["n_pieces"] for r in found.values())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        coder = pieces.PieceCoder(file.read())
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=file.name)
    score = lambda i: -np.log(2 - model.get_score(int(i)))
    for word in ("river", "lighthouse", "stones,", "señal"):
        text, best = "▁" + word, {0: 0.0}
        for end in range(1, len(text) + 1):
            ids = {a: model.piece_to_id(text[a:end]) for a in best}
            best[end] = max(best[a] + score(i) for a, i in ids.items() if i)
        assert np.isclose(sum(score(i) for i in coder.encode([word])[0]), best[len(text)])
