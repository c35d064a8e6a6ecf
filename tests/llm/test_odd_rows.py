"""Nulls in any column, empty and long texts, repeated rows, clashing column names and empty tables."""

import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    bpe,
    chat,
    decontamination,
    language,
    placement,
    pseudonyms,
    quality_model,
    quality_rules,
    simhash,
    token_files,
)

BIG = 2**60 + 1  # not a whole number of floating point steps
PASSAGE = "seven grey herons stood along the frozen canal before the first bell rang"
LONG = "a quiet morning on the river brought many small boats home " * 3000
ROWS = [
    (BIG, PASSAGE), (BIG, PASSAGE), (BIG + 2, LONG), (2, None), (3, ""), (4, " \n\t"), (5, "ß€ 你好 \U0001f600 é"),
    (None, "one text without any id, which says something of its own kind"), (None, None), (None, PASSAGE),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented rows, with further columns named like those that the operators use or return."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    names = ["k", "t", "x", "m", "fp", "ids", "slot", "shard", "component_id", "fingerprint", "score", "item_id", "part"]
    return rows.select("*", *[F.lit(None if n == "m" else n).cast("string").alias(n) for n in names])


def ids(rows):
    return sorted(((r["doc_id"] is not None, r["doc_id"] or 0) for r in rows))


ALL = sorted((i is not None, i or 0) for i, _ in ROWS)


def vocabulary(name=bpe.VOCABULARY):
    return bpe.vocabulary_path(name=name)


@pytest.mark.parametrize("apply", [
    quality_rules.quality_verdicts,
    simhash.near_duplicate_groups,
    pseudonyms.pseudonymize_documents,
    lambda d: placement.assign_shards(d, "doc_id"),
    lambda d: bpe.encode_documents(d, vocabulary()),
    lambda d: bpe.encoding_digests(d, vocabulary()),
    lambda d: language.predict_language(d, language.learn_profiles(d, lang="k")),
    lambda d: d.select("doc_id", quality_model.quality_score(None, F.col("text"))),
], ids=["rules", "groups", "pseudonyms", "shards", "encode", "digests", "language", "quality"])
def test_every_row_gets_a_row(docs, apply):
    assert ids(apply(docs).collect()) == ALL
    assert apply(docs.limit(0)).collect() == []


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    # Texts without words form one group; a row without an id stands for its group only when no other has one.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 5, BIG, BIG + 2]
    assert simhash.keep_one_per_group(docs.limit(0)).collect() == []


def test_copies_of_benchmark_items_go_whatever_their_id(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (None, PASSAGE), (3, None), (4, "")], "item_id long, text string")
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert ids(clean.collect()) == sorted((i is not None, i or 0) for i, text in ROWS if text != PASSAGE)
    found = decontamination.find_benchmark_passages(docs, items).select("doc_id", "item_id").collect()
    assert sorted(map(str, found)) == sorted(str(r) for r in spark.createDataFrame(
        [(d, i) for d in (BIG, BIG, None) for i in (1, None)], "doc_id long, item_id long").collect())
    assert ids(decontamination.drop_contaminated(docs, items.limit(0)).collect()) == ALL


def test_quality_filter_without_and_with_labels(spark, docs):
    labels = spark.createDataFrame([(BIG, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int")
    assert ids(quality_model.keep_good_documents(docs, labels.limit(0)).collect()) == ALL
    assert quality_model.keep_good_documents(docs, labels).columns == docs.columns
    assert quality_model.keep_good_documents(docs.limit(0), labels).collect() == []


def test_token_files_keep_all_rows(spark, docs, tmp_path):
    for name, rows, want in (("all", docs, ALL), ("none", docs.limit(0), [])):
        token_files.write_token_files(rows, str(tmp_path / name), vocabulary(token_files.VOCABULARY))
        back = token_files.read_token_files(spark, str(tmp_path / name), "long", token_files.ids_checksum).collect()
        assert ids(back) == want
        at = 0
        for row in sorted(back, key=lambda r: r["start"]):
            assert row["start"] == at
            at += row["n_tokens"]


def test_conversations_with_nulls(spark):
    # Invented turns.
    turns = spark.createDataFrame(
        [(BIG, 0, "user", "hello"), (BIG, None, None, None), (None, 0, "user", "lost"), (None, 1, "assistant", "found"),
         (BIG + 1, 0, "assistant", "")], "conv_id long, turn long, role string, text string").withColumn("ids", F.lit(1))
    path = vocabulary(token_files.VOCABULARY)
    out = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(turns, path), path).collect()}
    assert {i: r["n_turns"] for i, r in out.items()} == {BIG: 2, BIG + 1: 1, None: 2}
    assert out[None]["loss_chars"] == len("found")
    assert chat.conversation_digests(chat.format_turns(turns.limit(0), path), path).collect() == []
