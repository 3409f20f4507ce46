"""Toxicity, secrets, pseudonyms, empty tables and the pipeline; all texts and secrets are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from volpanel.llm import (multiset, packing, pieces, pseudonyms, quality, secrets, shards, simhash,
                          tokenfile, toxicity)


@pytest.fixture(scope="module")
def labelled(spark, folder_of):
    """Prose in which toxic rows hold one of three made-up insults."""
    draw, rows, labels = random.Random(2), [], []
    for k in range(900):
        words = [draw.choice(["the", "river", "of", "stone", "light", "and", "valley", "morning"]) + draw.choice(["", "s"])
                 for _ in range(40)]
        toxic = k % 6 == 0
        if toxic:
            words[draw.randrange(40)] = draw.choice(["blorgface", "snurkhead", "grelbag"])
        rows.append((k, " ".join(words), "en", "web", 0))
        if k < 600:
            labels.append((k, 1, int(toxic)))
    return folder_of(documents=spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
                     labels=spark.createDataFrame([*labels, (3, None, None)], "doc_id bigint, quality int, toxic int"))


def test_toxicity_on_documents_without_labels(spark, labelled):
    found = toxicity.document_toxicity(spark, labelled).where("doc_id >= 600").collect()
    assert len(found) == 300
    assert sum(r["is_toxic"] == (r["doc_id"] % 6 == 0) for r in found) >= 297


@pytest.fixture(scope="module")
def forest(spark):
    return secrets.train_forest(secrets.labelled_findings(spark))


def test_forest_on_findings_it_has_not_seen(spark, forest):
    fresh = secrets.labelled_findings(spark, 9000).where("xxhash64(value) % 3 = 0")
    held_out = fresh.join(secrets.labelled_findings(spark), "value", "left_anti")
    score = secrets.forest_expression(forest, F.col("x"))
    right = held_out.select("label", secrets.finding_features(F.col("before"), F.col("value"), F.col("after")).alias("x")).select(
        F.avg(((score >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_secrets_are_masked_and_names_are_not(spark, forest):
    key, name = "AKIA" + "Q7RT2MZK4WPL9XHD", "python_release_2024_final"
    rows = spark.createDataFrame([(1, f"use {key} here", 5), (2, f"see {name}", 5), (3, None, None), (4, "", 0)],
                                 "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secrets.masked(rows, forest).orderBy("doc_id").collect()] == [
        (1, "use [secret] here", 17), (2, f"see {name}", 5), (3, None, None), (4, "", 0)]


def test_assigned_secrets_of_any_length_and_characters(spark, forest):
    """All passwords are made up."""
    secret = {"password=Winter2024!": "password=[secret]", "DB_PASSWORD=hunter": "DB_PASSWORD=[secret]",
              "pwd: 'a b;c#1' end": "pwd: '[secret]' end", '{"token": "kqzwhvbt"}': '{"token": "[secret]"}',
              "log in with password=Xy.7$k-p, then": "log in with password=[secret], then", "Passwort: 483920.": "Passwort: [secret].",
              "secret_key = \"tr0ub4dor&3\"": "secret_key = \"[secret]\""}
    plain = ["password=None", "password=${DB_PASSWORD}", "token = get_token()", "password=[secret] and", "the secret: never give up", "secret: it was told",
             "x = Winter2024!", "a token of thanks"]
    rows = spark.createDataFrame([(t,) for t in [*secret, *plain]], "text string")
    found = {r["text"]: r["clean"] for r in secrets.scanned(rows, forest).select("row.text", "clean").collect()}
    assert found == secret | {t: t for t in plain}


def luhn_valid(digits):
    values = [int(d) for d in digits][::-1]
    return (sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    card = "4111111111111111"
    values = [card, "4111 1111 1111 1111", "4111111111111112", "+1 (415) 555-2671", "jo.doe7@mail.example.com", "10.20.30.40", "2021-03-04"]
    rows = spark.createDataFrame([(k, f"a {v} b {v}") for k, v in enumerate(values)] + [(99, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["clean"] for r in pseudonyms.with_pseudonyms(rows).select("row.doc_id", "clean").collect()}
    assert found.pop(99) is None
    new = []
    for k, value in enumerate(values):
        a, b = found[k][2:].split(" b ")
        assert a == b and (a != value or k == 2)
        new.append(a)
    assert luhn_valid(new[0]) and new[0] == new[1].replace(" ", "") and len(new[1]) == len(values[1])
    assert new[2] == values[2]  # not a card number
    assert new[4].endswith("@mail.example.com") and new[4][2] == "." and new[6][4] == "-"


def test_pseudonyms_are_valid_values_of_their_kind(spark):
    """All values are made up."""
    social = [f"{area:03d}-{group:02d}-{serial:04d}" for area in (1, 665, 667, 899) for group in (1, 50, 99) for serial in (1, 77, 9999)]
    invalid = ["000-12-3456", "666-12-3456", "912-12-3456", "123-00-4567", "123-45-0000", "31.02.1985"]
    dates = ["1985-03-14", "1985-03-14T10:00:00", "14.03.1985", "03/14/1985", "14.3.1985", "14-03-1985"]
    ibans = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]
    values = social + invalid + dates + ibans + ["jörg.müller@web.de", "AB12 4111 1111 1111 1111"]
    rows = spark.createDataFrame([(v, f"so {v} BIC") for v in values], "value string, text string")
    first, again = ({r["value"]: r["clean"][3:-4] for r in pseudonyms.with_pseudonyms(rows, key="k").select("row.value", "clean").collect()}
                    for _ in range(2))
    assert first == again and all(first[v] == v for v in invalid)
    new = [first[v] for v in social]
    assert len(set(new)) == len(social) and not set(new) & set(social)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", v) for v in new)
    year, month, day = first[dates[0]].split("-")
    assert [first[d] for d in dates[1:]] == [f"{year}-{month}-{day}T10:00:00", f"{day}.{month}.{year}", f"{month}/{day}/{year}",
                                             f"{day}.{month}.{year}", f"{day}-{month}-{year}"] and first[dates[0]] != dates[0]
    for v in ibans:
        plain = first[v].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 and plain[4:] != v.replace(" ", "")[4:]
    assert first[ibans[0]].replace(" ", "") == first[ibans[1]] and first[ibans[0]][4::5] == " " * 5
    name, host = first["jörg.müller@web.de"].split("@")
    assert host == "web.de" and name[4] == "." and sum(a == b for a, b in zip(name, "jörg.müller")) < 5
    assert first["AB12 4111 1111 1111 1111"].startswith("AB12 4") and "1111 1111" not in first["AB12 4111 1111 1111 1111"]


def test_cards_beside_other_numbers(spark):
    """The cards are the well-known numbers for trials."""
    card, other = "4111 1111 1111 1111", "378282246310005"
    texts = [f"{card} 123", f"{card.replace(' ', '')} 12/27", f"no 7 {card}", f"12 2027 {card} 123 {other} 4", f"{card} {card}",
             f"{card} 2nd", f"{card.replace(' ', '-')}-123", f"room 204 415-555-2671 {card}"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([card, other, *texts])], "k long, text string")
    clean = [r["clean"] for r in pseudonyms.with_pseudonyms(rows).orderBy("row.k").select("clean").collect()]
    new, new_other = clean[:2]
    assert new != card and new_other != other
    expected = [t.replace(card, new).replace(other, new_other).replace(card.replace(" ", ""), new.replace(" ", "")).replace(
        card.replace(" ", "-"), new.replace(" ", "-")) for t in texts]
    assert clean[2:-1] == expected[:-1]
    assert clean[-1].endswith(new) and "555-2671" not in clean[-1]


def test_phone_numbers_as_people_write_them(spark):
    """All numbers are made up."""
    phones = ["+1 (017) 555-7713", "+1 (415) 555-2671", "(415) 555-2671", "415-555-2671", "415.555.2671", "1-415-555-2671",
              "+49 30 1234567", "+49 (0)30 1234567", "030 1234567", "030/1234567", "0171-1234567", "0049 30 1234567",
              "+33 1 23 45 67 89", "01 23 45 67 89", "0612345678", "+34 612 34 56 78", "612 34 56 78", "+44 20 7946 0958",
              "020 7946 0958", "+39 06 1234567", "+351 21 123 4567"]
    others = ["10 000 000", "+20 000 000", "1,234,567,890", "0.0123456789", "ISBN 978-3-16", "1700000000", "912 345 678"]
    rows = spark.createDataFrame([(v, f"so {v} 10.20.30.40 or {v}.") for v in phones] + [(v, f"so {v} or") for v in others]
                                 + [("named", "Teléfono: 912 345 678, call 5552671"), ("dated", "so 01.02.2024 12:30 or")], "value string, text string")
    found = {r["value"]: r for r in pseudonyms.with_pseudonyms(rows).select("row.value", "clean", "found").collect()}
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    new = {}
    for v in phones:
        new[v] = found[v]["clean"][3:3 + len(v)]
        assert (found[v]["found"], new[v] != v, shape(new[v])) == (3, True, shape(v)), v
        assert found[v]["clean"].endswith(f" or {new[v]}."), v
    assert [v for v in others if found[v]["clean"] != f"so {v} or"] == []
    assert found["named"]["found"] == 2
    # The day is a date, not the start of a phone number: the time behind it stays.
    assert found["dated"]["found"] == 1
    assert re.fullmatch(r"so (?!01\.02\.2024)[0-3]\d\.[01]\d\.(?:19|20)\d\d 12:30 or", found["dated"]["clean"])
    digits = lambda v: "".join(c for c in new[v] if c.isdigit())
    assert digits("+1 (415) 555-2671")[1:] == digits("415-555-2671") == digits("1-415-555-2671")[1:]
    assert digits("+49 30 1234567")[2:] == digits("030 1234567")[1:] == digits("+49 (0)30 1234567")[3:]


def test_permutation_has_no_collisions(spark):
    pairs = spark.range(2500).select(F.array((F.col("id") / 50).cast("int"), (F.col("id") % 50).cast("int")).alias("v"))
    moved = pairs.select(pseudonyms.permuted(F.col("v"), F.array(F.lit(50), F.lit(50)), "test", "key").alias("m"))
    assert moved.distinct().count() == 2500


JOBS = [shards.document_shards, quality.document_quality, multiset.document_fingerprints, simhash.document_near_copies,
        tokenfile.document_tokens, packing.document_sequences, pieces.document_pieces, toxicity.document_toxicity,
        pseudonyms.document_pseudonyms, secrets.document_secrets, corpus_pipeline.run]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).count() == 0


def test_pipeline_stages_take_effect(spark, labelled):
    docs = spark.read.parquet(f"{labelled}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, labelled)
        assert docs.columns == before.columns, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, labelled)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert not [d for d in kept if d % 6 == 0] and len(kept) > 700
