"""Aligned tokens, token counts and the conversation tree against plain versions of themselves."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import common_rows, prefix_trie, pretokens, token_alignment, token_counts
from quarry.llm.bpe import vocabulary_path

BYTES, PIECES = vocabulary_path(name=pretokens.VOCABULARY), vocabulary_path(name=token_alignment.PIECES)
SIGNS = [*"ab 1'sté  \n\t\r日本\x85\xa0\x1c\x0b　 ²́ßж.,!▁٣\x00", "<|endoftext|>", " the", "😀"]
TEXTS = [None, "", " ", "  ", "a ", " a", "it's   2 o'clock\n\n ", "x" * 3000, "the harbour was quiet " * 4000,
         "the harbour", "the harbour", "日本語のテキスト。" * 50]


def random_texts(n):
    rnd = random.Random(5)
    return ["".join(rnd.choices(SIGNS, k=rnd.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", -1) for i, t in enumerate([*TEXTS, *random_texts(300)])]
    clashing = "doc_id long, text string, groups string, n_tokens int"
    return spark.createDataFrame([*rows, (None, "no id", None, None)], clashing).repartition(5)


@pytest.mark.parametrize("specials_are_text", [False, True])
def test_parts_of_texts_give_the_ids_of_the_library(monkeypatch, specials_are_text):
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = specials_are_text
    encoder = pretokens.ByteLevelEncoder(BYTES, specials_are_text)
    for section in (pretokens.SECTION, 5):
        monkeypatch.setattr(pretokens, "SECTION", section)
        for text in random_texts(3000):
            assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_are_those_of_the_library():
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=PIECES), token_alignment.PieceEncoder(PIECES)
    for text in random_texts(3000):
        found = encoder.encode(" " + text)
        if text and found is not None:
            assert found.tolist() == library.encode(text), repr(text)
        assert (found is None) == ("▁" in text)


@pytest.mark.parametrize("most", [0, token_counts.FREQUENT])
def test_counts_are_those_of_the_library(docs, most):
    library = Tokenizer.from_file(BYTES)
    rows = token_counts.count_tokens(docs, BYTES, most=most).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r["text"] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(docs.limit(0), BYTES).collect() == []


def plain_alignment(texts):
    """Ids of each group of tokens that end together, found by comparing all ends."""
    a_library, b_library = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_library.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(pretokens.byte_letters())}
    out = []
    for text in texts:
        a = a_library.encode(" " + text, add_special_tokens=False)
        b = b_library.encode(text)
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:-1], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_library.id_to_piece, b), strict=True)]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            out.append([])
            continue
        ends = [{sum(map(len, x[:i + 1])): i + 1 for i in range(len(x))} for x in (a_bytes, b_bytes)]
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        out.append([(a.ids[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:], strict=False)])
    return out


@pytest.mark.parametrize("most", [0, common_rows.MOST])
def test_aligned_tokens_equal_a_plain_search(docs, most):
    rows = [r for r in docs.collect() if len(r["text"] or "") < 10_000]
    plain = plain_alignment([r["text"] or "" for r in rows])
    counts = Counter((a[-1], b[-1]) for groups in plain for a, b in groups)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    short = docs.where("text IS NULL OR length(text) < 10000")
    aligned = token_alignment.align_tokens(short, BYTES, PIECES)
    found = token_alignment.add_link_statistics(aligned, most).collect()
    want = Counter()
    for r, groups in zip(rows, plain, strict=True):
        links = [(a[-1], b[-1]) for a, b in groups]
        want[r["doc_id"], sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
             len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)] += 1
    columns = ["doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum"]
    assert Counter(tuple(r[c] for c in columns) for r in found) == want
    assert token_alignment.add_link_statistics(aligned.limit(0)).collect() == []


def test_long_texts_are_aligned_in_sections(spark):
    text = "it's an endless   harbour\n" * 100_000
    row = token_alignment.align_tokens(spark.createDataFrame([(text,)], "text string"), BYTES, PIECES).first()
    groups = [g.split("|") for g in row["groups"].split(";")]
    a, b = (",".join(side).split(",") for side in zip(*groups, strict=True))
    assert list(map(int, a)) == Tokenizer.from_file(BYTES).encode(" " + text).ids
    assert list(map(int, b)) == sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(text)
    assert (row["n_a"], row["n_b"], len(row["links"])) == (len(a), len(b), len(groups))


def plain_tree(conversations):
    """Nodes of a dictionary of conversations, from lists of members."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        words = len(re.findall(prefix_trie.WORD, node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(own) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("most", [0, common_rows.MOST])
def test_conversation_tree_equals_a_plain_tree(spark, most):
    rnd = random.Random(8)
    # Invented turns that often agree; one conversation is much longer than a block.
    conversations = {c: [(rnd.choice(["user", ""]), rnd.choice(["", "yes  no", "a b c"])) for _ in range(rnd.randint(0, 11))]
                     for c in [*range(90), 2**60 + 1]}
    conversations[90] = [("user", "on and on")] * 100
    conversations[91] = conversations[90][:40]
    conversations[92] = conversations[90][:]
    rows = [(c, i if i else None, role or None, text or None) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost")], "conv_id long, turn int, role string, text string")
    every = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    extra = turns.withColumns({"id": F.lit(1), "words": F.lit("x"), "block": F.lit(None).cast("int")}).repartition(4)
    found = prefix_trie.conversation_tree(extra, every, most)
    assert sorted(map(tuple, found.collect())) == plain_tree(conversations)
    without_silent = {c: t for c, t in conversations.items() if t}
    assert sorted(map(tuple, prefix_trie.conversation_tree(turns).collect())) == plain_tree(without_silent)
    assert prefix_trie.conversation_tree(turns.limit(0)).collect() == []
