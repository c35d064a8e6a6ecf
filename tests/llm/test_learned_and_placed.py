"""Language, quality and placement: held-out accuracy and stability on small built tables."""

import random

import numpy as np

from quarry.llm import language, placement, quality_model

WORDS = {"en": "the and with house from their which would people water", "fr": "les des avec maison pour leur quelle serait gens eau",
         "de": "der und mit haus von ihrer welche würde leute wasser"}


def _text(lang, rng, n=30):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    langs = list(WORDS)
    train = spark.createDataFrame([(_text(x, rng), x) for x in langs * 20] + [(None, "en"), ("x", None)], "text string, lang string")
    profiles = language.learn_profiles(train)
    assert profiles.names == tuple(sorted(langs))
    texts = [(i, _text(langs[i % 3], rng), 0) for i in range(60)]
    odd = [(60, None, 0), (61, "", 0), (62, "12 -- 日", 0), (63, "34 !?", 0), (64, _text("fr", rng, 300_000), 0)]
    rows = spark.createDataFrame(texts + odd, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in language.predict_language(rows, profiles).collect()}
    assert all(got[i].lang_pred == langs[i % 3] for i in range(60)) and got[64].lang_pred == "fr"
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (60, 61, 63)) and got[62].lang_pred in langs
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.learn_profiles(train.limit(0))
    assert {r.lang_pred for r in language.predict_language(rows, nothing).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = [_text("en", rng, rng.randrange(20, 200)) for _ in range(120)]
    bad = [_text("en", rng, 60).upper().replace(" ", "!! ") for _ in range(60)] + ["buy " * rng.randrange(20, 90) for _ in range(60)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 240, 2)] + [(1, None)], "doc_id long, quality int")
    model = quality_model.fit_quality(rows, labels)
    scores = {r.doc_id: r.s for r in rows.select("doc_id", quality_model.quality_score(model, rows.text).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i < 120) for i in range(1, 240, 2)]) > 0.95
    kept = quality_model.keep_good_documents(rows, labels.limit(0))
    assert kept.count() == rows.count()


def test_isotonic_pools_falling_neighbours():
    fitted = quality_model.isotonic(np.array([1, 2, 3, 4]), np.array([0.0, 1.0, 0.0, 1.0]), np.array([1.0, 1.0, 3.0, 1.0]))
    assert fitted.tolist() == [0, 0.25, 0.25, 1]


def test_placement_is_even_and_stable(spark):
    names = tuple(f"s{i}" for i in range(10))
    table = placement.lookup_table(names, 1009)
    shares = np.bincount(table)
    assert shares.max() - shares.min() <= 1
    fewer = placement.lookup_table(names[:-1], 1009)
    moved = np.mean([a != b for a, b in zip(table, fewer) if a != 9])
    assert moved < 0.2
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "doc_id long, shard string")
    got = placement.assign_shards(rows, "doc_id", names, 1009).collect()
    assert len(got) == 4 and len({r.shard for r in got if r.doc_id == 1}) == 1
    assert placement.assign_shards(rows.limit(0), "doc_id", names, 1009).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    rows = spark.range(500).withColumnRenamed("id", "doc_id")
    placement.write_shards(rows, "doc_id", str(tmp_path / "out"), ("a", "b"), 11, 2)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 500 and {r[0] for r in back.select("_shard").distinct().collect()} == {"a", "b"}


def test_long_texts_are_bundled_like_short_ones(monkeypatch):
    texts = ["", "One river, two boats.", "x", "Über die Brücke " * 3, "no", "\n the end"]
    whole = language.bundles(texts, np.arange(len(texts)), len(texts))
    for size in (1, 2, 7):
        monkeypatch.setattr(language, "PIECE_CHARS", size)
        assert np.array_equal(language.bundles(texts, np.arange(len(texts)), len(texts)), whole)
