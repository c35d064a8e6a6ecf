r"""Conversations as token sequences with a loss mask.

A turn is written ``### role: text </turn>``. The three marks are reserved ids
behind the vocabulary, spliced between separately encoded segments, so no text
can produce them. Where a text holds the strings of such marks, one backslash
is put before each; reading takes it away again. The loss mask covers the
texts of the assistant and comes from prefix sums over where these begin and
end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pretokens import byte_level_encoder

MARKS = ("### ", ": ", " </turn>\n")  # before the role, before the text, after the text
CONTROL = re.compile(r"(\\*)(###|</turn>)")
ESCAPED = re.compile(r"\\(\\*)(###|</turn>)")
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turns(conversations: DataFrame, path: str) -> DataFrame:
    """``conv_id, turn, ids, loss`` of every row: its token ids and which of them are learned.

    Null roles and texts count as empty. Other columns are not read. The
    tokenizer file must be at ``path`` on every machine.
    """

    def assemble(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_encoder(path, specials_are_text=True)
        first = encoder.library.get_vocab_size()
        role_mark, text_mark, end_mark = (np.array([first + i]) for i in range(len(MARKS)))
        for names, contents in parts:
            roles = (encoder.encode(escape(x)) for x in names)
            texts = (encoder.encode(escape(x)) for x in contents)
            turns, begins, ends, at = [], [], [], 0
            for name, role, text in zip(names, roles, texts, strict=True):
                turns.append(np.concatenate([role_mark, role, text_mark, text, end_mark]))
                if name == LEARNED_ROLE:
                    begins.append(at + len(role) + 2)
                    ends.append(at + len(role) + 2 + len(text))
                at += len(turns[-1])
            steps = np.bincount(begins, minlength=at + 1) - np.bincount(ends, minlength=at + 1)
            loss = np.cumsum(steps)[:at] > 0
            cuts = np.cumsum([len(x) for x in turns])[:-1]
            yield pd.DataFrame({"ids": turns, "loss": np.split(loss, cuts) if turns else []})

    of = F.pandas_udf(assemble, "ids array<int>, loss array<boolean>")
    formatted = of(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), formatted.alias("formatted")).select(
        "conv_id", "turn", "formatted.ids", "formatted.loss")


def read_turn(ids: np.ndarray, loss: np.ndarray, decode, first: int) -> tuple[str, str, str, str]:
    """Role, text, learned text and rendered form of one formatted turn."""
    marks = np.flatnonzero(ids >= first)
    role, text = (decode(ids[a + 1:b].tolist()) for a, b in zip(marks, marks[1:], strict=False))
    return unescape(role), unescape(text), unescape(decode(ids[loss].tolist())), "".join(
        (MARKS[0], role, MARKS[1], text, MARKS[2]))


def conversation_digests(turns: DataFrame, path: str) -> DataFrame:
    """Digests of each conversation, read back from its formatted turns.

    Turns come in the order of ``turn``, null first, and equal ones in the
    order of their ids. Turns without a ``conv_id`` make one conversation.
    They are read one by one, so a conversation of any length fits in memory.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        library = byte_level_encoder(path, specials_are_text=True).library
        first, current, state = library.get_vocab_size(), None, None

        def decode(ids):
            return library.decode(ids, skip_special_tokens=False)

        def result():
            n, turns_hash, chars, loss_hash, rendered = state
            return current, n, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), rendered

        for pdf in batches:
            done = []
            for row in pdf.itertuples():
                if state is None or row.conv_id != current:
                    if state is not None:
                        done.append(result())
                    current, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, rendered = read_turn(row.ids, np.asarray(row.loss, bool), decode, first)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(rendered)
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([result()], columns=names)

    schema = ("conv_id string, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")
    names = [x.split()[0] for x in schema.split(", ")]
    # Ids travel as strings: pandas would turn whole numbers beside a null into floating point.
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids").select(
        F.col("conv_id").cast("string").alias("conv_id"), "ids", "loss")
    return ordered.mapInPandas(read, schema).withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
