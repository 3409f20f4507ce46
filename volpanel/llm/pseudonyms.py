"""Personal data replaced by pseudonyms of the same format.

Card, bank account (IBAN), phone and social security numbers, network addresses,
dates and mail addresses are found by pattern and validated.  Their digits (letters,
day numbers) go through a keyed Feistel network that permutes the values of a
format among themselves: the result looks like the original, two values never
share a pseudonym, and equal values get equal ones in all documents.  Only who
has the key can tell which is which.

A date gets the same new day in every notation.  Dates with slashes may have day
or month first, so two of them in different order can share a pseudonym.  In mail
names, letters outside Latin-1 stay.

All of it is one projection of Spark expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.llm.spans import joined, segments
from volpanel.llm.tables import let, read_documents, text_of

ROUNDS = 8
#: Dates run over 270 x 270 days from the first one, up to August 2099.
FIRST_DATE, DATE_RADIX = "1900-01-01", 270

MAIL = r"(?<![\p{L}\p{N}_.+%-])[\p{L}\p{M}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
#: Areas 000, 666 and 900 to 999 and parts of zeros only are never issued.
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
DATE = r"(?<![\w-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?:(?=T\d)|(?![\w-]))"
#: Day or month first, by separator.
WRITTEN_DATE = "|".join(rf"(?<![\w./-])(?:0?[1-9]|[12]\d|3[01]){mark}(?:0?[1-9]|[12]\d|3[01]){mark}(?:19|20)\d\d(?![\w/-]|\.\d)"
                        for mark in (r"\.", "/", "-"))
#: Characters of an IBAN by country, from the public registry.
IBAN_LENGTHS = {"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
                "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
                "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24}
IBAN = r"(?<!\w)(?:" + "|".join(rf"{country}\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for country, n in IBAN_LENGTHS.items()) + r")(?!\w)"
#: What may stand between two digits of a phone number, and around numbers without a country code.
GAP, START, END = r"\)? ?[/.-]? ?", r"(?<![\w+.,/-])", r"(?![\w-]|[.,]\d)"
PHONE_WORDS = "phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|téléphone|portable|teléfono|móvil"
#: With a country code: ten or nine digits where a country has a fixed length, else as far as the digits go.
INTERNATIONAL = (rf"(?<![\w+])(?:\+|00(?=[1-9]\d{{0,2}}(?:{GAP}\(?\d){{7,11}}(?!\d)))(?:[17][ .-]?\(?\d(?:{GAP}\d){{9}}"
                 rf"|(?:3[134]|4[18])[ .-]?(?:\(0\) ?)?\(?[1-9](?:{GAP}\d){{8}}"
                 rf"|(?:39[ .-]?\(?0|[2-689]\d\d?[ .-]?(?:\(0\) ?)?\(?[1-9])(?:{GAP}(?!{ADDRESS}|{DATE})\d){{5,11}})(?!\d)")
#: Without one: 415-555-2671, 01 23 45 67 89, 030 / 1234567, 612 34 56 78, and any digits after a word for phones.
NATIONAL = "|".join((
    rf"{START}(?:1[ .-])?(?:\(\d{{3}}\)[ .-]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{END}",
    rf"{START}0[1-9](?:[ .-]\d\d){{4}}{END}",
    rf"{START}(?!\d\d[./-]\d\d[./-]\d{{4}}(?!\d)|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d|\d{{9}}(?!\d)|\d{{12}})"
    rf"\(?0[1-9](?:{GAP}(?!{ADDRESS}|{DATE})\d){{7,10}}{END}",
    rf"{START}[6-9](?:\d\d[ -]\d\d|\d[ -]\d{{3}})[ -]\d\d[ -]\d\d{END}",
    rf"(?<=\b(?iu:{PHONE_WORDS})[.:]{{0,2}} {{0,2}})(?!{ADDRESS}|{DATE})\(?\d(?:{GAP}(?!{ADDRESS}|{DATE})\d){{5,11}}{END}"))
PHONE = rf"(?=[+(\d])(?:{INTERNATIONAL}|{NATIONAL})"
#: What comes before the digits that a phone's pseudonym changes: country code or leading zero, and one digit more.
PHONE_HEAD = (r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
              r"|\(?0|1(?=[ .-]))?[ .(/-]*\d")
#: Thirteen to nineteen digits from the start of a group of digits; any groups at their end may be other numbers.
CARD_START, CARD_END = r"(?:(?<![\w-])|(?<=[ -]\d{1,19}[ -])|(?<=(?<![\w-])\d{1,19}[ -]))", r"(?:(?![\w-])|(?=[ -]\d))"
CARD = rf"{CARD_START}(?=(\d(?:[ -]?\d){{12,18}}{CARD_END}))"
#: How cards are printed: in one piece, in fours, or as 4-6-5 and 4-6-4.
PRINTED_CARD = r"^(?:\d+|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,4}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})$"
OTHERS = "|".join((PHONE, SOCIAL, ADDRESS, DATE, WRITTEN_DATE))
#: Letters and digits that are replaced by others of the same row.
CLASSES = (("0", "9"), ("a", "z"), ("A", "Z"), ("ß", "ö"), ("ø", "ÿ"), ("À", "Ö"), ("Ø", "Þ"))
MOVABLE = "[" + "".join(f"{first}-{last}" for first, last in CLASSES) + "]"


def permuted(values: Column, radixes: Column, kind: str, key: str) -> Column:
    """``values`` (each from 0 to its radix) after a keyed Feistel network: a bijection for every length.

    In turn, one half of the array is shifted by a hash of the other half.
    """
    half = F.floor((F.size(values) + 1) / 2)

    def turn(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, 1, half))
        digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), number, F.array_join(other, ",")), 256)
        def shifted(digits: Column) -> Column:
            return F.transform(state, lambda value, i: F.when(
                (i < half) == first,
                (value + F.conv(F.substring(digits, F.pmod(4 * i, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int"))
                % F.get(radixes, i)).otherwise(value))
        return let(digest, shifted)

    return F.aggregate(F.array(*[F.lit(k) for k in range(ROUNDS)]), values, turn)


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _permuted_characters(value: Column, kind: str, key: str, fixed: Column | int = 0) -> Column:
    """Letters and digits permuted within their class, but for the first ``fixed`` digits; the rest stays in place."""
    def by_class(c: Column, value) -> Column:
        chosen = F
        for first, last in CLASSES:
            chosen = chosen.when(c.between(first, last), value(ord(first), ord(last)))
        return chosen

    code = lambda c: by_class(c, lambda first, last: F.ascii(c) - first)
    radix = lambda c: by_class(c, lambda first, last: F.lit(last - first + 1))

    def rewritten(characters: Column) -> Column:
        movable = F.slice(F.filter(characters, lambda c: c.rlike(MOVABLE)), F.lit(fixed + 1), F.size(characters))
        moved = permuted(F.transform(movable, code), F.transform(movable, radix), kind, key)

        def placed(new: Column) -> Column:
            start = F.struct(F.lit("").alias("text"), F.lit(-fixed).alias("at"))
            def add(done: Column, c: Column) -> Column:
                value, moves = F.get(new, done["at"]), c.rlike(MOVABLE)
                base = by_class(c, lambda first, last: F.lit(first))
                return F.struct(F.concat(done["text"], F.when(moves & (done["at"] >= 0), F.char(base + value)).otherwise(c)).alias("text"),
                                (done["at"] + moves.cast("int")).alias("at"))
            return F.aggregate(characters, start, add)["text"]

        return let(moved, placed)

    return let(_characters(value), rewritten)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum of a string of digits; card numbers have a multiple of ten."""
    backwards = F.transform(_characters(F.reverse(digits)), lambda d: d.cast("int"))
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def card_numbers(text: Column) -> Column:
    """The runs of digits in a text that pass the Luhn check, longest first.

    A run may begin and end at any space or hyphen, so that a security code, a
    date or a count beside a card doesn't hide it.  A run that only passes by
    chance, together with a part of a card as it is printed, is left out.
    """
    ends = F.array(*[F.lit(rf"^\d(?:[ -]?\d){{{n - 1}}}{CARD_END}") for n in range(13, 20)])
    runs = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(CARD), 1), lambda longest: F.transform(
        ends, lambda end: F.regexp_substr(longest, end)))))
    valid = F.filter(runs, lambda run: run.isNotNull() & (luhn_sum(_digits(run)) % 10 == 0))

    def chosen(cards: Column) -> Column:
        printed = F.filter(cards, lambda run: run.rlike(PRINTED_CARD))
        whole = F.filter(cards, lambda run: run.rlike(PRINTED_CARD) | ~F.exists(
            printed, lambda card: run.contains(F.substring(card, 1, 4))))
        return F.transform(F.sort_array(F.transform(whole, lambda run: F.struct(F.char_length(run), run.alias("run"))), False),
                           lambda sized: sized["run"])

    return let(valid, chosen)


def iban_remainder(value: Column) -> Column:
    """The remainder by 97 of an IBAN with its country and check digits moved to the end; valid ones have 1."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.char_length(plain)), F.substring(plain, 1, 4))
    return F.aggregate(_characters(moved), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)


def personal_pattern(text: Column) -> Column:
    """A pattern for the personal data of this text; its card numbers and IBANs, which no pattern can validate, stand in it.

    Digits grouped unlike a card count as one only where nothing else begins.
    """
    def either(cards: Column) -> Column:
        return F.concat(F.lit(r"(?<!\w)(?:"), F.array_join(F.array_append(cards, F.lit("(?!)")), "|"), F.lit(r")(?!\w)"))

    ibans = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(IBAN), 0)), lambda iban: iban_remainder(iban) == 1)
    return let(card_numbers(text), lambda cards: F.concat_ws(
        "|", F.lit(MAIL), either(ibans), either(F.filter(cards, lambda run: run.rlike(PRINTED_CARD))), F.lit(OTHERS),
        either(F.filter(cards, lambda run: ~run.rlike(PRINTED_CARD)))))


def _card(value: Column, key: str) -> Column:
    """A valid card number with the same first digit and separators."""
    body, last = F.substring(value, F.lit(1), F.char_length(value) - 1), F.lit("0")
    return let(_permuted_characters(body, "card", key, fixed=1), lambda moved: F.concat(
        moved, F.pmod(-luhn_sum(_digits(F.concat(moved, last))), F.lit(10)).cast("string")))


def _phone(value: Column, key: str) -> Column:
    """A number of the same country; with and without country code it gets the same digits."""
    return _permuted_characters(value, "phone", key, fixed=F.char_length(_digits(F.regexp_extract(value, PHONE_HEAD, 0))))


def _iban(value: Column, key: str) -> Column:
    """A number of the same country with valid check digits; those inside some countries' account numbers may not hold."""
    def checked(moved: Column) -> Column:
        blank = F.concat(F.substring(moved, 1, 2), F.lit("00"), F.substring(moved, F.lit(5), F.char_length(moved)))
        return F.concat(F.substring(moved, 1, 2), F.lpad((98 - iban_remainder(blank)).cast("string"), 2, "0"),
                        F.substring(moved, F.lit(5), F.char_length(moved)))

    # The old check digits follow from the rest, so nothing is lost with them.
    return let(_permuted_characters(value, "iban", key, fixed=4), checked)


def _social(value: Column, key: str) -> Column:
    """A number that could be issued: each part is counted over its valid values."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(k)).cast("int") for k in (1, 2, 3))
    places = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    new = permuted(places, F.array(F.lit(898), F.lit(99), F.lit(9999)), "social", key)
    return let(new, lambda v: F.format_string(
        "%03d-%02d-%04d", v[0].cast("int") + F.when(v[0] >= 665, 2).otherwise(1), v[1].cast("int") + 1, v[2].cast("int") + 1))


def _date(value: Column, key: str, notation: str = "yyyy-MM-dd", read: str | None = None) -> Column:
    """A date in the range, or null for impossible and later ones."""
    first, radix = F.lit(FIRST_DATE).cast("date"), F.lit(DATE_RADIX)
    day = F.date_diff(F.try_to_date(value, read or notation), first)
    moved = permuted(F.array(F.floor(day / DATE_RADIX).cast("int"), day % DATE_RADIX), F.array(radix, radix), "date", key)
    new = let(moved, lambda v: F.date_format(F.date_add(first, (v[0] * DATE_RADIX + v[1]).cast("int")), notation))
    return F.when(day.between(0, DATE_RADIX * DATE_RADIX - 1), new)


def _written_date(value: Column, key: str) -> Column:
    """Dots and hyphens have the day first; slashes the month, unless only the day can be."""
    return F.coalesce(
        F.when(value.contains("."), _date(value, key, "dd.MM.yyyy", "d.M.yyyy")),
        F.when(value.contains("/"), F.coalesce(_date(value, key, "MM/dd/yyyy", "M/d/yyyy"), _date(value, key, "dd/MM/yyyy", "d/M/yyyy"))),
        F.when(value.contains("-"), F.coalesce(_date(value, key, "dd-MM-yyyy", "d-M-yyyy"), _date(value, key, "MM-dd-yyyy", "M-d-yyyy"))),
        value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    return F.array_join(permuted(parts, F.array_repeat(F.lit(256), 4), "address", key), ".")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of a text's ``personal_pattern``."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    size = F.char_length(_digits(value))
    return (F.when(value.contains("@"), F.concat(_permuted_characters(name, "mail", key), F.lit("@"), host))
            .when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), F.coalesce(_date(value, key), value))
            .when(value.rlike(f"^(?:{WRITTEN_DATE})$"), _written_date(value, key))
            .when(value.rlike("^[A-Z]"), _iban(value, key))
            .when(value.startswith("+") | (size < F.when(value.startswith("00"), 15).otherwise(13)), _phone(value, key))
            .otherwise(_card(value, key)))


def with_pseudonyms(documents: DataFrame, text: str = "text", key: str | None = None) -> DataFrame:
    """``row`` with ``clean``, the text in which personal data is replaced, and the ``found`` values' count.

    Without a ``key`` a random one is drawn, which nobody keeps: values are then
    linked within this result only.  A null text stays null.
    """
    key = key or secrets.token_hex(16)
    parts = let(personal_pattern(F.col(text)), lambda pattern: segments(F.col(text), pattern))
    may_have = F.col(text).rlike(r"@|\d\D?\d")
    return documents.select(F.struct("*").alias("row"), F.when(may_have, parts).alias("parts")).select(
        "row", F.when(F.size("parts") > 1, joined(F.col("parts"), lambda v: pseudonym(v, key))).otherwise(F.col(f"row.{text}")).alias("clean"),
        F.greatest(F.size("parts") - 1, F.lit(0)).cast("long").alias("found"))


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms, and how many values were found."""
    return with_pseudonyms(read_documents(spark, folder), key=key).select("row.doc_id", F.col("clean").alias("text"), "found")
