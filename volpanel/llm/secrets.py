"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Any long run of letters and digits may be a key, a password, a checksum or a
name, and so may whatever is assigned to a word like "password", of any length
and characters.  A forest tells them apart by the candidate's length, its changes between
letters and digits, how much of it dictionary words cover, whether it lies in a
path, and the words beside it.  It is trained from labelled findings.  Its trees
become one Spark expression, so scanning and masking are a plain projection.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.llm.spans import segments
from volpanel.llm.tables import let, read_documents

MASK = "[secret]"
TREES, DEPTH, SEED = 25, 6, 17
#: Characters before and after a candidate that count as its neighbourhood.
BEFORE, AFTER = 32, 16

CREDENTIAL_WORDS = ("pass(word|wort|wd|phrase)?|pwd|kennwort|mot de passe|contraseña|secret([_-]?key)?|token|api[_-]?key|"
                    "access[_-]?key|auth|bearer|credential")
#: Sixteen or more letters, digits and joining marks, with a digit and a letter among them.
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
#: What is assigned to a credential word: up to the closing quote, or to white space without the marks that end a clause.
#: The first, short look back spares most places the long one.
_TO_WORD = rf"(?<=(?iu:{CREDENTIAL_WORDS})s?[\"']?\s{{0,2}}[:=]{{1,3}}>?\s{{0,2}}"
ASSIGNED = (r"(?<=[:=>\s\"'])(?<=[:=>]\s{0,2}[\"']?)(?:"
            rf"{_TO_WORD}\")[^\"\n]++(?=\")|{_TO_WORD}')[^'\n]++(?=')|{_TO_WORD}[\"']?)[^\s\"':=>](?:\S*[^\s\"',;.)\]}}])?)")
CANDIDATE = f"{ASSIGNED}|{LONG_RUN}"
#: Values that stand for a secret or fetch it: names of types and constants, references, calls and masks.
STAND_IN = (r"^(?i:null|none|nil|true|false|undefined|string|str|text|bytes|int|required|optional|yes|no|x+|\*+|\.+)$"
            r"|^(?:[<\[{]|\$[{(A-Z]|%[A-Z(])|^[A-Za-z_][\w.]*[(\[]|^[a-z_]+(?:\.[A-Za-z_]+)+$")
CHECKSUM_WORDS = "commit|revision|sha-?[0-9]*|md5|checksum|digest|hash|etag|uuid|build|version|file|id"
DICTIONARY = (
    "about account admin after application archive backup before build cache class client cloud code commit "
    "common config content control core data date default delete device document download error event example "
    "export family feature file filter first folder format function general group handler header history image "
    "import index info install internal item java last level library license light linux list local lock login "
    "main manager master media message method model module name network number object order output package page "
    "parameter partner path picture platform player point policy process product profile program project public "
    "python query read record region release remote report request resource response result return review sample "
    "schema search section server service session setting share site size source stage start state static status "
    "store stream string style summary support system table task temp template test text theme thread time title "
    "tool type update upload user util value version video view window work write").split()
FEATURES = ("length", "runs", "distinct", "digits", "dictionary", "separators", "in_path", "credential", "checksum",
            "stand_in", "prose")


def finding_features(before: Column, value: Column, after: Column) -> Column:
    """What the forest looks at, as an array of doubles in the order of ``FEATURES``."""
    size = F.char_length(value).cast("double")
    left, right = F.lower(F.right(before, F.lit(BEFORE))), F.substring(after, 1, AFTER)
    share = lambda pattern: 1 - F.char_length(F.regexp_replace(value, pattern, "")) / size
    return F.array(
        size,
        F.char_length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+", ".")) / size,
        F.size(F.array_distinct(F.split(value, ""))) / size,
        share("[0-9]"),
        share("(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))),
        share("[/_-]"),
        (left.rlike(r"[/\\.:]$") | right.rlike(r"^[/\\]|^\.\w")).cast("double"),
        left.rlike(rf"({CREDENTIAL_WORDS})\W*$").cast("double"),
        left.rlike(rf"\b({CHECKSUM_WORDS})\W*$").cast("double"),
        value.rlike(STAND_IN).cast("double"),
        (left.rlike(r":\s+$") & value.rlike(r"^[\p{L}'’-]+$") & right.rlike(r"^,? \p{L}")).cast("double"))


def labelled_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """(before, value, after, label): made-up findings of known kinds, 1 for secrets.

    Kinds are cloud keys, service tokens and assigned passwords against
    checksums, commits, identifiers, file paths, dashed ids, stand-ins for
    secrets and sentences that go on after a word like "secret".
    """
    n = F.col("id")

    def drawn(alphabet: str, size: int, salt: int) -> Column:
        picks = F.sequence(F.lit(1), F.lit(size))
        return F.array_join(F.transform(picks, lambda i: F.substring(
            F.lit(alphabet), F.pmod(F.xxhash64(n, i, F.lit(salt)), F.lit(len(alphabet))).cast("int") + 1, F.lit(1))), "")

    def one_of(choices: list[str], salt: int) -> Column:
        return F.get(F.array(*map(F.lit, choices)), F.pmod(F.xxhash64(n, F.lit(salt)), F.lit(len(choices))).cast("int"))

    hexadecimal, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    prose = ["in the ", "and then ", "for ", "", "see ", "la casa de ", "und das ", "pour le "]
    assigned = ["password=", "passwd: ", "token = \"", "secret=", "api_key: ", "auth_token=", "access_key = "]
    summed = ["commit ", "sha256:", "md5 ", "checksum ", "etag: ", "revision ", "build ", "hash "]
    given = ["password=", "passwd=", "pwd = ", "secret=\"", "token = \"", "api_key: \"", "password:", "auth_token='"]
    told = ["the password: ", "a secret: ", "one more token: ", "das passwort: ", "la contraseña: "]
    stand_ins = ["None", "null", "true", "string", "required", "<password>", "${PASSWORD}", "$(pass show mail)", "[secret]", "[secret",
                 "{{ token }}", "********", "os.environ[\"TOKEN\"]", "getpass()", "request.token", "self.password", "xxxx"]
    word, other = one_of(DICTIONARY, 1), one_of(DICTIONARY, 2)
    digits = F.pmod(F.xxhash64(n, F.lit(3)), F.lit(9999)).cast("string")
    kinds = [
        (one_of(prose + assigned, 4), F.concat(F.lit("AKIA"), drawn(upper, 16, 5)), 1),
        (one_of(prose + assigned, 6), F.concat(F.lit("ghp_"), drawn(mixed, 36, 7)), 1),
        (one_of(assigned, 8), drawn(hexadecimal, 18, 9), 1),
        (one_of(assigned, 10), drawn(hexadecimal, 40, 11), 1),
        (one_of(assigned, 12), drawn(mixed, 24, 13), 1),
        (one_of(prose, 14), drawn(mixed, 40, 15), 1),
        (one_of(summed + prose, 16), drawn(hexadecimal, 40, 17), 0),
        (one_of(summed, 18), drawn(hexadecimal, 64, 19), 0),
        (one_of(summed, 20), drawn(hexadecimal, 32, 21), 0),
        (one_of(prose, 22), F.concat_ws("_", word, other, word, digits), 0),
        (one_of(["/usr/", "src/", "https://host.example/", "./"], 23), F.concat_ws("/", word, other, F.concat(word, digits)), 0),
        (one_of(prose + ["id "], 24), F.concat_ws("-", *[drawn(hexadecimal, k, 25 + k) for k in (8, 4, 4, 4, 12)]), 0),
        (one_of(given + assigned, 50), F.concat(F.initcap(word), digits, drawn("!?#$%&*+.-", 1, 51)), 1),
        (one_of(given, 52), F.substring(drawn(mixed[:52], 20, 53), F.lit(1), F.pmod(F.xxhash64(n, F.lit(54)), F.lit(17)).cast("int") + 4), 1),
        (one_of(given + assigned, 55), drawn(mixed + "!?#$%&*+.-_@/", 11, 56), 1),
        (one_of(given, 57), F.concat(word, F.when(n % 2 == 0, other).otherwise("")), 1),
        (one_of(given + assigned, 58), drawn("0123456789", 6, 59), 1),
        (one_of(given + assigned, 60), one_of(stand_ins, 61), 0),
        (one_of(told, 62), F.when(n % 2 == 0, word).otherwise(F.substring(
            drawn(mixed[26:52], 12, 63), F.lit(1), F.pmod(F.xxhash64(n, F.lit(64)), F.lit(12)).cast("int") + 1)), 0),
    ]
    kind = F.pmod(n, F.lit(len(kinds)))
    pick = lambda field: F.get(F.array(*[k[field] if field < 2 else F.lit(k[field]) for k in kinds]), kind.cast("int"))
    return spark.range(0, rows, 1, 2).select(
        pick(0).alias("before"), pick(1).alias("value"),
        F.when(kind == len(kinds) - 1, one_of([" of the", " and", ", which"], 41)).otherwise(
            one_of([" and", ".", "\" in", "\n", ", which"], 40)).alias("after"),
        pick(2).cast("double").alias("label"))


def train_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """A forest from labelled (before, value, after, label) findings; null fields count as empty."""
    clean = [F.coalesce(c, F.lit("")) for c in ("before", "value", "after")]
    rows = findings.where("value <> ''").select("label", finding_features(*clean).alias("x")).select(
        "label", *[F.col("x")[k].alias(name) for k, name in enumerate(FEATURES)])
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(table.select("features", "label"))


def forest_expression(model: RandomForestClassificationModel, features: Column) -> Column:
    """The share of trees that vote for a secret, as one expression over the feature array."""
    def tree(lines: list[str]) -> Column:
        line = lines.pop(0).strip()
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = tree(lines)
        lines.pop(0)  # the matching Else
        return F.when(features[int(feature)] <= float(limit), below).otherwise(tree(lines))

    votes = F.lit(0.0)
    for member in model.trees:
        votes = votes + tree([x for x in member.toDebugString.splitlines()[1:] if x.strip()])
    return votes / len(model.trees)


def findings(text: Column, model: RandomForestClassificationModel) -> Column:
    """Every candidate of a text as (before, value, score), in text order; the last has the rest as ``before``."""
    def judged(parts: Column) -> Column:
        return F.transform(parts, lambda part, i: F.struct(
            part["before"].alias("before"), part["match"].alias("value"),
            F.when(part["match"].isNotNull(), let(
                finding_features(part["before"], part["match"], F.coalesce(F.get(parts, i + 1)["before"], F.lit(""))),
                lambda x: forest_expression(model, x))).alias("score")))
    return let(segments(text, CANDIDATE), judged)


def scanned(documents: DataFrame, model: RandomForestClassificationModel, text: str = "text",
            threshold: float = 0.5) -> DataFrame:
    """``row`` with its ``findings`` and the ``clean`` text, in which secrets are masked; null texts stay null."""
    found = F.when(F.col(text).rlike(CANDIDATE), findings(F.col(text), model))
    clean = F.array_join(F.transform("findings", lambda f: F.concat(
        f["before"], F.when(f["score"] >= threshold, MASK).otherwise(F.coalesce(f["value"], F.lit(""))))), "")
    return documents.select(F.struct("*").alias("row"), found.alias("findings")).select(
        "row", "findings", F.coalesce(clean, F.col(f"row.{text}")).alias("clean"))


def masked(documents: DataFrame, model: RandomForestClassificationModel, text: str = "text",
           length: str = "n_chars") -> DataFrame:
    """``documents`` with secrets masked in ``text``, and ``length``, where there is such a column, brought up to date."""
    new = {text: F.col("clean"), length: F.when(F.col("clean") == F.col(f"row.{text}"), F.col(f"row.{length}"))
           .otherwise(F.char_length("clean"))} if length in documents.columns else {text: F.col("clean")}
    return scanned(documents, model, text).select(
        *[new[c].cast(documents.schema[c].dataType).alias(c) if c in new else F.col(f"row.`{c}`") for c in documents.columns])


def document_secrets(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Every candidate in every document: its place, its digest, the forest's score and the verdict."""
    model = train_forest(labelled_findings(spark))
    rows = scanned(read_documents(spark, folder), model, threshold=threshold)
    start = F.aggregate(F.slice("findings", 1, F.col("at")), F.lit(0).cast("long"), lambda total, f: (
        total + F.char_length(f["before"]) + F.coalesce(F.char_length(f["value"]), F.lit(0))))
    placed = rows.select("row.doc_id", "findings", F.posexplode("findings").alias("at", "finding"))
    return placed.where("finding.value is not null").select(
        "doc_id", (start + F.char_length("finding.before")).alias("start"),
        F.char_length("finding.value").cast("long").alias("length"),
        F.sha2(F.col("finding.value"), 256).alias("value_sha256"), "finding.score",
        (F.col("finding.score") >= threshold).alias("is_secret"))
