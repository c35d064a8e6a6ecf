"""Encoding, token files and chat formatting: exact round trips and the library's own results."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe, chat, token_files
from quarry.llm.id_coder import BLOCK_IDS, decode_ids, encode_ids, id_shares

TEXTS = [None, "", "Été the  <|endoftext|> it's 日本ß ² x\u0300  ẞ", "aaaaaaa a aaaa  ", "I'LL don't 12,34 \x85  x",
         "İstanbul\x1c\x1f a\x0bb", "  \n\n x\t\ty \n ", "''s 's!'re", "😀 \u200b ok", "ab" * 30_000, "of the " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 11, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


def expected(name):
    library = Tokenizer.from_file(bpe.vocabulary_path(name=name))
    library.no_truncation()
    return library, {i * 7 % 11: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_forced_boundaries_change_nothing(docs):
    path = bpe.vocabulary_path()
    library, want = expected(bpe.VOCABULARY)
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, path).collect()}
    assert {k: r.ids for k, r in rows.items()} == want
    assert {k: r.decoded for k, r in rows.items()} == {k: library.decode(v, skip_special_tokens=False) for k, v in want.items()}
    for r in bpe.encoding_digests(docs, path).collect():
        assert r.n_tokens == len(want[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(np.array(want[r.doc_id], "<u4").tobytes()).hexdigest()
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("ids", [
    [], [0], [65535, 0, 65535], [7] * 5000, list(range(BLOCK_IDS)), [200_000, 3] * 3000, list(range(100_000)),
    np.random.default_rng(1).zipf(1.3, 50_000).clip(max=150_000).tolist()], ids=lambda x: str(len(x)))
def test_id_coder_round_trip(ids):
    known = id_shares(np.array(ids, np.int64))
    blocks, sums = encode_ids(np.array(ids, np.int64), *known)
    lengths = [len(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    assert decode_ids(blocks, lengths, sums, *known).tolist() == ids
    if blocks:  # each block can be read alone, and damage is noticed
        assert decode_ids(blocks[-1:], lengths[-1:], sums[-1:], *known).tolist() == ids[-lengths[-1]:]
        with pytest.raises(ValueError, match="damaged"):
            decode_ids(blocks, lengths, [s ^ 1 for s in sums], *known)


def test_id_coder_beats_the_plain_order_0_entropy():
    # Each id mostly has the same successor, which only the higher orders can tell.
    draw = np.random.default_rng(2)
    ids = np.where(draw.random(40_000) < 0.9, np.arange(40_000) % 50, draw.integers(0, 50, 40_000))
    blocks, _ = encode_ids(ids, *id_shares(ids))
    share = np.bincount(ids) / len(ids)
    assert 8 * sum(map(len, blocks)) < 0.5 * -(share * np.log2(share)).sum() * len(ids)


def test_token_files_round_trip(spark, docs, tmp_path):
    _, want = expected(token_files.VOCABULARY)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, bpe.vocabulary_path(name=token_files.VOCABULARY))
    rows = sorted(token_files.read_token_files(spark, folder, "array<int>", lambda x: x.tolist()).collect())
    start = 0
    for key, row in zip(sorted(want), rows, strict=True):
        assert tuple(row) == (key, start, len(want[key]) + 1, [*want[key], 0])
        start += row.n_tokens


def test_token_files_of_named_texts(spark, tmp_path):
    rows = spark.createDataFrame([("b/2", "two words"), ("a 1", None), (None, "x")], "name string, body string")
    folder = str(tmp_path / "named")
    token_files.write_token_files(rows, folder, bpe.vocabulary_path(name=token_files.VOCABULARY), "name", "body")
    back = token_files.read_token_files(spark, folder, "int", len, "string").orderBy("start").collect()
    assert [r.doc_id for r in back] == [None, "a 1", "b/2"]
    assert all(r.n_tokens == r.value for r in back)


def test_escapes_can_be_undone():
    for text in ("", "### x", r"\### \\</turn>", "######", "\\", r"a\\\### b</turn></turn>"):
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert all(escaped[m.start() - 1] == "\\" for m in __import__("re").finditer("###|</turn>", escaped) if m.start())


def test_conversations_are_read_back(spark):
    # Invented turns; some hold the template's own marks.
    turns = [(1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", "### User: <|endoftext|>"),
             (2, None, None, None), (3, 0, "assistant", ""), (3, 1, "assistant", "été 日本 " * 3000), (3, 2, "user", "end")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    path = bpe.vocabulary_path(name=token_files.VOCABULARY)
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(rows, path), path).collect()}
    for key in (1, 2, 3):
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == key)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert got[key].n_turns == len(own)
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_turns(rows.limit(0), path).count() == 0
