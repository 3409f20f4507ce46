"""Small document tables for the corpus jobs; all texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, position string, size string"


def made_up_texts(n: int, seed: int = 5) -> list[str | None]:
    """Random prose with exact and near copies, odd white space, nulls, empty and very long texts."""
    draw = random.Random(seed)
    words = ["the", "of", "and", "to", "river", "stone", "Über", "señal", "garçon", "light,", "end.", "a", "42", "x#y", "日本"]
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "one two", "  two  spaces ", "tab\tand\nline ", "The end.", "The end."]
    while len(texts) < n:
        body = [draw.choice(words) + draw.choice(["", "", str(draw.randrange(60))]) for _ in range(draw.randrange(3, 90))]
        text = "".join(w + draw.choice([" ", " ", " ", " ", "\n"]) for w in body).strip()
        texts += [text, text] if draw.random() < 0.2 else [text]
        if draw.random() < 0.2:
            texts.append(text + " more")
    texts[-1] = "very long text. " * 3000 + "end"
    return texts[:n]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows with a gap in their ids, a repeated row and extra columns named like the jobs' own."""
    rows = [(3 * k, t, "en", "web", len(t or ""), "r", "p", "s") for k, t in enumerate(made_up_texts(150))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def folder_of(scratch_dir):
    """Writes tables into a new folder and returns its path."""
    count = iter(range(1000))

    def written(**tables):
        path = f"{scratch_dir}/corpus-{next(count)}"
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}.parquet")
        return path

    return written


@pytest.fixture(scope="session")
def corpus(folder_of, documents):
    return folder_of(documents=documents)


@pytest.fixture(scope="session")
def empty_corpus(folder_of, no_documents, spark):
    return folder_of(documents=no_documents, labels=spark.createDataFrame([], "doc_id bigint, quality bigint, toxic bigint"))


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.collect()}
