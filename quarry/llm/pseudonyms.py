"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's check (card numbers, telephone
numbers, IP addresses, calendar dates) are replaced by a keyed permutation of
the same format. A Feistel network over the two halves of a value is such a
permutation: different values stay different, and one value gets the same
pseudonym in every document. Addresses and credentials, which have no fixed
range of values, get keyed hashes in their format. All of it is Spark
expressions over the single row.

Telephone numbers are found in the usual groupings of North America, France,
Germany, Spain and Britain, and of any country after a + or 00. Not found are
local numbers without an area code, undivided ones that begin with neither 0
nor +, and dates with a month's name or a year of two digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

ROUNDS = 8
# For trying the job out. Real runs pass a secret of their own.
EXAMPLE_KEY = "example key, not secret"
FIRST_DATE = "1900-01-01"
DATE_HALF = 270  # dates are permuted within 270 * 270 days from FIRST_DATE, to August 2099

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET_NAME = (r"(?i:(?<![A-Za-z])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
               r"[\x22']?\s{0,3}[=:]\s{0,3}[\x22']?)")
SECRET = SECRET_NAME + "[A-Za-z0-9+/_=-]{16,}+"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = ("(?<![\\w/-])(?<!\\d\\.)(?:" + "|".join(
    rf"\d{{4}}{s}\d{{2}}{s}\d{{2}}|\d{{1,2}}{s}\d{{1,2}}{s}\d{{4}}" for s in ("-", "/", r"\.")) + r")(?![\w/-]|\.\d)")

# A digit of a telephone number, after a separator or none. Where the length varies, none is
# taken from an address, a date or a card number that follows.
EACH = r"(?: ?[()/] ?|[ .-])?\d"
CARD_NEXT = r"(?<!\d)(?:\d{13}|\d{4}(?:[ -]\d{4}){3}(?![ -]?\d{4})|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d))"
NEXT = rf"(?: ?[()/] ?|[ .-])?(?!{IP}|{DATE}|{CARD_NEXT})\d"
# After the + or 00: North America, then France and Spain, Britain, and all others.
ABROAD = (rf"(?:1(?:{EACH}){{10}}|3[34](?: ?\(0\))?(?:{EACH}){{9}}|44(?: ?\(0\))?(?:{EACH}){{10}}"
          rf"|\d(?:{EACH}){{7,12}}?(?=[ -]{CARD_NEXT})|\d(?:{NEXT}){{7,12}})(?!\d)")
PHONE = rf"(?<![\w+])\+{ABROAD}|(?<!\w)\((?:\d{{3}}\) ?\d{{3}}[ .-]?\d{{4}}|0[1-9]\d{{0,3}}\)(?:{NEXT}){{5,9}})(?!\d)"
LOCAL_PHONE = r"(?<!\d)(?<!\d[./-])(?:00" + ABROAD + "|(?:" + "|".join([
    *(rf"(?:1{s})?\d{{3}}{s}\d{{3}}{s}\d{{4}}" for s in (" ", r"\.", "-")),  # 555-123-4567
    *(rf"0[1-9](?:{s}\d\d){{4}}" for s in ("", " ", r"\.", "-")),  # 01 23 45 67 89
    *(rf"[6-9]\d\d{s}\d{{3}}{s}\d{{3}}|[6-9]\d\d(?:{s}\d\d){{3}}|9\d{s}\d{{3}}{s}\d\d{s}\d\d" for s in " -"),  # 612 345 678
    rf"0[1-9](?:{NEXT}){{7,10}}",  # 030 12345678, 020 7946 0958
]) + r")(?!\d))"
# What stays of a telephone number: the country code, or the 0 or 1 dialled before an area code.
PHONE_START = (r"^(?:(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?"
               r"|1(?=[ .-])|0|\(0(?!\d\d\) ?\d{3}-\d{4}$))")

# Numbers side by side, up to the next address or date. What they hold is told apart by _numbers.
NUMBERS = (rf"(?<![\w-])(?<!\d\.)(?=\d(?:(?: ?/ ?|[ .-])?\d){{8}})"
           rf"\d++(?:(?: ?/ ?|[ .-])(?!{IP}|{DATE})\d++)*+")
ANY = "|".join((EMAIL, SECRET, PHONE, IP, DATE, NUMBERS))

CARD_LENGTHS = (16, 15, 14, 19, 18, 17, 13)  # the most usual first
USUAL_CARD = r"^(?:\d+|\d{4}(?:\D\d{4}){3}|\d{4}\D\d{6}\D\d{4,5})$"


def _prf(key: str, *parts: Column) -> Column:
    """Keyed pseudo-random number from a hash of ``parts``."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(key: str, kind: str, value: Column, left: Column, right: Column) -> Column:
    """Keyed permutation of whole numbers from 0 to ``left * right - 1``.

    The halves are ``value div right`` and ``value mod right``; in turn, a
    keyed function of one half is added to the other.
    """

    def turn(acc, i):
        l, r = acc["l"], acc["r"]
        return F.struct(
            F.when(i % 2 == 0, (l + _prf(key, F.lit(kind), left, right, i, r)) % left).otherwise(l).alias("l"),
            F.when(i % 2 == 1, (r + _prf(key, F.lit(kind), left, right, i, l)) % right).otherwise(r).alias("r"))

    # Decimal division, since floating point is too coarse for 18 digits.
    start = F.struct(((value - value % right) / right.cast("decimal(20,0)")).cast("long").alias("l"),
                     (value % right).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda acc: acc["l"] * right + acc["r"])


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permutation of digit strings (up to 18 digits) of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    out = permute(key, kind, digits.cast("long"), _power_of_ten(half), _power_of_ten(F.length(digits) - half))
    return F.lpad(out.cast("string"), F.length(digits), "0")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _into_form(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    return F.aggregate(
        F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("k")),
        lambda acc, c: F.struct(
            F.concat(acc["out"], F.when(c.rlike(r"^\d$"), F.substr(digits, acc["k"], F.lit(1))).otherwise(c)).alias("out"),
            (acc["k"] + F.when(c.rlike(r"^\d$"), 1).otherwise(0)).alias("k")),
        lambda acc: acc["out"])


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum modulo 10; places from the right with ``place % 2 == doubled`` count double."""

    def add(total, x):
        d = x["d"].cast("int")
        twice = 2 * d
        return total + F.when(x["i"] % 2 == doubled, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d)

    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    return F.aggregate(places, F.lit(0), add) % 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _replace(text: Column, pattern: str, new: Callable[[Column], Column],
             between: Callable[[Column], Column] = lambda gap: gap) -> Column:
    """``text`` with ``new`` of each match of ``pattern`` and ``between`` of each gap."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(
        F.transform(F.split(text, pattern), between), F.transform(found, new),
        lambda gap, x: F.concat(gap, F.coalesce(x, F.lit("")))), "")


def _card(key: str, found: Column) -> Column:
    """A card number with new digits and a valid check digit."""

    def with_check_digit(new):
        return F.concat(new, ((10 - luhn_sum(new, 0)) % 10).cast("string"))

    payload = F.regexp_replace(found, r"\D|\d\D*$", "")
    return _into_form(found, _let(_let(payload, lambda x: permute_digits(key, "card", x)), with_check_digit))


def _card_form(length: int, mark: str = "") -> str:
    """Pattern of a card number: one group of digits, or groups of three and more with one kind of separator."""
    grouped = "|".join(rf"\d(?:{s}{mark}(?=\d{{3}})\d|\d){{{length - 1}}}" for s in " -")
    return rf"(?=\d{{3}})(?:{grouped})(?!\d)"


def _mark(length: int, usual: Column | bool) -> Column:
    """Letter for a card number of ``length`` digits, a capital one for the usual groupings."""
    letter = chr(ord("a") + length - min(CARD_LENGTHS))
    return F.when(usual, letter.upper()).otherwise(letter)


def _marked_cards(numbers: Column) -> Column:
    """``numbers`` with a letter before each group of digits that begins a valid card number."""
    groups = F.regexp_extract_all(numbers, F.lit(r"\d+\D*"), F.lit(0))
    begun = [F.regexp_extract_all(numbers, F.lit(rf"(?=({_card_form(n)})?)\d+"), F.lit(1)) for n in CARD_LENGTHS]

    def marked(row):
        marks = [F.when((row[str(i)] != "") & (luhn_sum(_digits(row[str(i)]), 1) == 0),
                        _mark(n, row[str(i)].rlike(USUAL_CARD))) for i, n in enumerate(CARD_LENGTHS)]
        return F.concat(F.coalesce(*marks, F.lit("")), row["group"])

    named = [x.alias(str(i)) for i, x in enumerate(begun)]
    return F.array_join(F.transform(F.arrays_zip(groups.alias("group"), *named), marked), "")


def _marked_form() -> str:
    """Pattern of the marked card numbers. An unusual grouping gives way to a usual one that begins inside it."""
    forms = []
    for n in CARD_LENGTHS:
        letter = chr(ord("a") + n - min(CARD_LENGTHS))
        forms += [letter.upper() + _card_form(n, "[a-zA-Z]?"), letter + _card_form(n, "[a-z]?")]
    return "|".join(forms)


def _numbers(key: str, found: Column) -> Column:
    """Numbers side by side, with the card and telephone numbers among them replaced.

    A card number begins and ends with a group of digits and has a valid check
    digit. Groups of one or two digits count as parts of one only if no other
    number stands beside it, since a tenth of all digit strings pass the check
    and tables of small numbers would be changed.
    """
    digits = _digits(found)
    alone = found.rlike(r"^[\d -]+$") & F.length(digits).between(min(CARD_LENGTHS), max(CARD_LENGTHS)) & (luhn_sum(digits, 1) == 0)

    def plain(part):
        return F.regexp_replace(part, "[a-zA-Z]", "")

    def phones(part):
        return F.when(part.rlike(LOCAL_PHONE), _replace(part, LOCAL_PHONE, lambda x: _phone(key, x))).otherwise(part)

    def replaced(marked):
        cards = _replace(marked, _marked_form(), lambda x: _card(key, plain(x)), lambda gap: _let(plain(gap), phones))
        return F.when(marked != found, cards).when(alone, _card(key, found)).otherwise(phones(found))

    return _let(_marked_cards(found), replaced)


def _phone(key: str, found: Column) -> Column:
    """All digits after ``PHONE_START`` are permuted, so a number gets one pseudonym with and without country code."""
    start = F.regexp_extract(found, PHONE_START, 0)
    rest = F.substr(found, F.length(start) + 1)
    return F.concat(start, _into_form(rest, _let(_digits(rest), lambda x: permute_digits(key, "phone", x))))


def _ip(key: str, found: Column) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda acc, x: acc * 256 + x)
    half = F.lit(65536).cast("long")

    def dotted(v):
        return F.concat_ws(".", *[F.shiftright(v, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])

    new = F.transform(F.array(permute(key, "ip", value, half, half)), dotted)[0]
    return F.when(F.forall(octets, lambda x: x < 256), new).otherwise(found)


def _date(key: str, found: Column) -> Column:
    """Calendar dates within the permuted range; others, such as 2020-02-31, stay.

    Day and month are read in this order, or in the other if only that gives a date.
    """
    separator = F.regexp_extract(found, r"\D", 0)
    short = found.rlike(r"(?<!\d)\d(?!\d)")

    def in_form(form, padded):
        day = F.datediff(F.try_to_timestamp(F.translate(found, "/.", "--"), F.lit(form)).cast("date"),
                         F.lit(FIRST_DATE).cast("date"))
        half = F.lit(DATE_HALF).cast("long")
        new = F.date_add(F.lit(FIRST_DATE).cast("date"), permute(key, "date", day.cast("long"), half, half).cast("int"))
        out = F.when(short, F.date_format(new, form)).otherwise(F.date_format(new, padded))
        return F.when(day.between(0, DATE_HALF**2 - 1), F.replace(out, F.lit("-"), separator))

    return F.when(found.rlike(r"^\d{4}"), F.coalesce(in_form("yyyy-MM-dd", "yyyy-MM-dd"), found)).otherwise(
        F.coalesce(in_form("d-M-yyyy", "dd-MM-yyyy"), in_form("M-d-yyyy", "MM-dd-yyyy"), found))


def _email(key: str, found: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(found)), 256)
    return F.concat(F.lit("user-"), F.left(digest, F.lit(16)), F.lit("@example.org"))


def _secret(key: str, found: Column) -> Column:
    """The name before the credential stays; the value becomes hex digits, at most 64."""
    value = F.regexp_extract(found, f"^{SECRET_NAME}(.*)$", 1)
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("secret"), value), 256)
    return F.concat(F.left(found, F.length(found) - F.length(value)), F.left(digest, F.length(value)))


def pseudonym(key: str, found: Column) -> Column:
    """Replacement for one match of ``ANY``."""
    kinds = ((EMAIL, _email), (SECRET, _secret), (PHONE, _phone), (IP, _ip), (DATE, _date))
    out = _numbers(key, found)
    for pattern, replace in reversed(kinds):
        out = F.when(found.rlike(f"^(?:{pattern})$"), replace(key, found)).otherwise(out)
    return out


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with personal data replaced; null stays null, texts without any stay as they are.

    Numbers and dates hold a digit, e-mail addresses an @ and credentials a colon
    or equals sign before them, so texts without any of these are not searched.
    """
    return F.when(text.rlike("[0-9@=:]"), _replace(text, ANY, lambda x: pseudonym(key, x))).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str = EXAMPLE_KEY, text: str = "text") -> DataFrame:
    """``docs`` with the column ``text`` pseudonymized; rows and other columns stay."""
    return docs.withColumn(text, pseudonymize(F.col(text), key))


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pseudonymize_documents(docs)
