import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions.text import long_lowercase_tokens
from quarry.plans.words import count_words, top_words
from quarry.sources.text import read_text_lines
from tests.helpers import lines_df


def test_top_words_example(spark):
    lines = lines_df(spark, {"b.txt": ["Science science  SCIENCE, model",
                                       "dataset dataset analysis models"]})
    got = [(r.rank, r.word, r.n) for r in top_words(lines).collect()]
    assert got == [(1, "science", 2), (2, "dataset", 2), (3, "science,", 1),
                   (4, "models", 1), (5, "analysis", 1)]


def test_tokens_positions_and_separators(spark):
    lines = lines_df(spark, {"b.txt": ["Science,  tab\tinside\rMODELS x", ""]})
    rows = [(r.position, r.token) for r in long_lowercase_tokens(lines).orderBy("position").collect()]
    assert rows == [(1, "science,"), (3, "tab\tinside"), (4, "models")]


def test_length_counts_code_points(spark):
    lines = lines_df(spark, {"b.txt": ["ÉCOLES ñandús 漢字漢字漢字 abcde"]})
    words = {r.word for r in count_words(lines).collect()}
    assert words == {"écoles", "ñandús", "漢字漢字漢字"}


def test_folder_lines_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="quarry-text-")
    os.makedirs(os.path.join(folder, "sub"))
    big = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    files = {"a.txt": big, "sub/b.txt": ["", "tab\there", "cr\rkept", "trailing  "]}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 5
        rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert rows == want


def test_folder_lines_without_numbers(spark):
    folder = tempfile.mkdtemp(prefix="quarry-text-")
    with open(os.path.join(folder, "c.txt"), "w", encoding="utf-8") as fh:
        fh.write("one\n\ntwo\n")
    got = read_text_lines(spark, folder, with_line_numbers=False)
    assert sorted(r.line for r in got.collect()) == ["", "one", "two"]
    assert got.select(F.countDistinct("file_name")).first()[0] == 1


def test_numbering_survives_another_cut_of_the_files(spark, tmp_path):
    names = ["a b.txt", "c%20d.txt", "e+f.txt"]
    for name in names:
        (tmp_path / name).write_text("".join(f"{i} {'x' * 20}\n" for i in range(2000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
        lines = read_text_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {(r.file_name, r.line_no, int(r.line.split()[0])) for r in rows} == {
        (name, i + 1, i) for name in names for i in range(2000)}
    assert len(rows) == 6000
