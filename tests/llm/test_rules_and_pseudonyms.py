"""Quality rules and pseudonyms against plain Python versions."""

import re
from collections import Counter

import pytest

from quarry.llm.pseudonyms import EXAMPLE_KEY, permute, pseudonymize_documents
from quarry.llm.quality_rules import quality_verdicts

SENTENCE = "the cat and the dog sat on a mat with their old friends"
TEXTS = [
    None, "", " \t\n", "one", SENTENCE * 3, f"{SENTENCE}\n{SENTENCE}\n\n{SENTENCE} x", "a b c d e f g h " * 4,
    "# $x %\x0b| " * 30, "\n".join(f"line {i} of the longer text is {i * i} here" for i in range(50)),
    "no\u00a0break été 日本 😀 " * 9, "w " * 300, "x" * 50_000, " ".join(f"w{i % 400}" for i in range(3000)),
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_version(spark):
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in quality_verdicts(rows).collect()}
    for i, text in enumerate(TEXTS):
        want = plain(text)
        assert tuple(got[i])[1:6] == want, text and text[:40]
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert not got[0].kept and got[8].kept
    assert quality_verdicts(rows.limit(0)).count() == 0


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    a, b = F.lit(10).cast("long"), F.lit(100).cast("long")
    values = [r[0] for r in spark.range(1000).select(permute("k", "kind", F.col("id"), a, b)).collect()]
    assert sorted(values) == list(range(1000)) != values


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


# All personal data below is invented for the test.
@pytest.mark.parametrize(("found", "form"), [
    ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"), ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("233.254.104.120", r"\d+(\.\d+){3}"), ("2020-02-29", r"\d{4}-\d\d-\d\d"), ("29/02/2020", r"\d\d/\d\d/\d{4}"),
    ("für.20@mail9.example.com", r"user-\w+@example\.org"), ('token = "ffc3105535f423f352535e4a"', r'token = "\w{24}"'),
    ("api_key=ffc3105535f423f352535e4a", r"api_key=[0-9a-f]{24}"),
    ("password: correct-horse-battery-staple", r"password: [0-9a-f]{28}"), ("me@a" + ".b" * 20_000, r"user-\w+@example\.org"),
])
def test_values_keep_their_form_and_link(spark, found, form):
    rows = spark.createDataFrame([(1, f"See {found}, ok."), (2, f"{found}\n{found}")], "doc_id long, text string")
    first, second = (r.text for r in pseudonymize_documents(rows).orderBy("doc_id").collect())
    new = first.removeprefix("See ").removesuffix(", ok.")
    assert re.fullmatch(form, new) and new != found
    assert second == f"{new}\n{new}"
    if found[0] == "4":
        assert luhn(new.replace(" ", ""))
    other = pseudonymize_documents(rows, EXAMPLE_KEY + "!").orderBy("doc_id").first().text
    assert other != first


# The card numbers are invented for the test, too.
def test_card_numbers_beside_other_numbers(spark):
    a, b = "4111 1111 1111 1111", "5500 0000 0000 0004"
    texts = [a, b, f"{a} {b}", f"{a} 12/25", f"{a} 123", f"1234 {a} 99", f"{a} 10.1.2.3", "4111111111111111 123"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = [r.text for r in pseudonymize_documents(rows).orderBy("doc_id").collect()]
    new_a, new_b = got[:2]
    assert new_a != a and new_b != b and luhn(new_a.replace(" ", "")) and luhn(new_b.replace(" ", ""))
    assert got[2:6] == [f"{new_a} {new_b}", f"{new_a} 12/25", f"{new_a} 123", f"1234 {new_a} 99"]
    assert got[6].startswith(f"{new_a} ") and not got[6].endswith(" 10.1.2.3")
    assert got[7] == new_a.replace(" ", "") + " 123"


# So are the telephone numbers and dates. Each line holds one value in several forms.
SAME = [
    ["+33 1 23 45 67 89", "0033 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "0123456789"],
    ["+49 30 12345678", "030 12345678", "030/12345678", "(030) 12345678"],
    ["+34 612 34 56 78", "612 345 678", "612-34-56-78"], ["+44 20 7946 0958", "020 7946 0958"],
    ["+1 555 123 4567", "555-123-4567", "(555) 123-4567", "555.123.4567", "1-555-123-4567"],
    ["24.12.1985", "24/12/1985", "24-12-1985"], ["12/25/1985", "12.25.1985"], ["4.7.1985", "4/7/1985"],
]


def test_telephone_numbers_and_dates_in_many_forms(spark):
    card = "4111 1111 1111 1111"
    texts = [x for line in SAME for x in line]
    beside = [f"{line[0]} {card}" for line in SAME] + [f"{card} {line[-1]}" for line in SAME]
    rows = spark.createDataFrame(list(enumerate([*texts, *beside, card])), "doc_id long, text string").coalesce(1)
    got = [r.text for r in pseudonymize_documents(rows).orderBy("doc_id").collect()]
    new = dict(zip(texts, got, strict=False))
    for line in SAME:
        for x in line:
            assert new[x] != x and re.sub(r"\d", "", new[x]) == re.sub(r"\d", "", x)
        assert len({re.sub(r"\D", "", new[x])[-8:] for x in line}) == 1, line
    assert got[len(texts):-1] == [f"{new[x[0]]} {got[-1]}" for x in SAME] + [f"{got[-1]} {new[x[-1]]}" for x in SAME]


def test_other_texts_stay(spark):
    texts = [None, "", "x" * 300_000, "version 1.2.3 of 2020-02-31", "order 4111111111111112", "999.1.1.1", "a @ b 17"]
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    assert [tuple(r) for r in pseudonymize_documents(rows).orderBy("doc_id").collect()] == [
        (i, t, "k") for i, t in enumerate(texts)]
