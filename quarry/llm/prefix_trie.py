"""Shared beginnings of conversations, as a tree of turns.

A node stands for the first turns of one or more conversations. Every
conversation is cut into blocks of ``BLOCK`` turns, whose ids stand in columns
side by side, and one ROLLUP over these columns aggregates all prefixes
together. A block is keyed by a fingerprint of all turns before it, the node
at which the block before ends. So long conversations need no further passes.

Sums over subtrees are sums over the conversations that pass a node: every
node is counted for its smallest conversation only, and every leaf likewise.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import operator
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common_rows import MOST, join_counted
from quarry.operators.sizing import materialize

BLOCK = 8
TURNS = [f"t{k + 1}" for k in range(BLOCK)]
NODE, PARENT = ["f1", "f2"], ["p1", "p2"]  # two 64-bit fingerprints; zero for the root
WORD = r"[^\x20\x09-\x0D]+"


def _print(salt: int, place: Column, turn: Column) -> Column:
    """Fingerprint of a turn at its place; those of all turns up to a node are combined by exclusive or."""
    return F.when(turn.isNotNull(), F.xxhash64(F.lit(salt), place, turn)).otherwise(F.lit(0).cast("long"))


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block of turns.

    ``before`` is the node above the block, with the number of words so far.
    ``t1`` to ``t8`` are its turns, each with the words up to its end; they
    are null past the end of the conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws("\n", F.char_length(role).cast("string"), role, text), 256)
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.unhex(F.substring(digest, 1, 32)).alias("id"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    order = Window.partitionBy("conv_id").orderBy("turn", "id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("place", F.row_number().over(order).cast("long"))
    own = [_print(k, F.col("place"), F.col("id")) for k in (1, 2)]
    above = [F.bit_xor(c).over(upto).bitwiseXOR(c).alias(f) for c, f in zip(own, NODE, strict=True)]
    rows = rows.select("conv_id", "place", "id", "n_words", F.sum("n_words").over(upto).alias("words"), *above)
    at = (F.col("place") - 1) % BLOCK
    before = F.struct(*NODE, (F.col("words") - F.col("n_words")).alias("words"))
    blocks = rows.groupBy("conv_id", F.expr(f"(place - 1) DIV {BLOCK}").alias("block")).agg(
        F.max(F.when(at == 0, before)).alias("before"),
        *[F.max(F.when(at == k, F.struct("id", "words"))).alias(t) for k, t in enumerate(TURNS)])
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(blocks, "conv_id", "left_anti")
    root = F.expr("named_struct('f1', 0L, 'f2', 0L, 'words', 0L)")
    return blocks.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("block"), root.alias("before")),
                              allowMissingColumns=True)


def _node(salt: int, turns: list[str]) -> Column:
    """Fingerprint of the node that a block's ``turns`` lead to."""
    places = [F.col("block") * BLOCK + k + 1 for k in range(BLOCK)]
    prints = [_print(salt, place, F.col(t)["id"]) for place, t in zip(places, turns, strict=False)]
    return functools.reduce(lambda a, b: a.bitwiseXOR(b), prints, F.col("before")[f"f{salt}"])


def roll_up(blocks: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    """Aggregates over the conversations that pass each node.

    Also returns the node and its parent, its ``depth``, and ``words_above``,
    the number of words in the turns above it.
    """
    turns = ", ".join(TURNS)
    columns = ", ".join(f"{expression} AS {name}" for name, expression in aggregates.items())
    grouped = blocks.sparkSession.sql(
        f"SELECT block, before, {turns}, {BLOCK} - bit_count(grouping_id()) AS level, {columns} "
        f"FROM {{blocks}} GROUP BY block, before, ROLLUP({turns})", blocks=blocks)
    path = F.array_compact(F.array(*TURNS))
    # Groups beyond the end of a conversation repeat its last node, as does a later block without its turns.
    grouped = grouped.where((F.size(path) == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    last = F.col("block") * BLOCK + F.col("level")
    nodes = grouped.withColumns({f: _node(k, TURNS) for k, f in enumerate(NODE, 1)} | {
        "depth": last, "path": path})
    tip = F.get("path", F.col("level") - 1)["id"]
    above = F.when(F.col("level") > 1, F.get("path", F.col("level") - 2)["words"]).otherwise(F.col("before")["words"])
    return nodes.select(*NODE, *[F.col(f).bitwiseXOR(_print(k, last, tip)).alias(p) for k, (f, p) in enumerate(
        zip(NODE, PARENT, strict=True), 1)], "depth", above.alias("words_above"), *aggregates)


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its rows' ``conv_id`` in ascending order, joined by commas.

    Ids are read in order and hashed as they come, so any number may end at one node.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for pdf in batches:
            done = []
            for key, rows in itertools.groupby(zip(pdf.f1, pdf.f2, pdf.conv_id, strict=True), operator.itemgetter(0, 1)):
                ids = ",".join(row[2] for row in rows)
                if key == node:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if state:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.select(*NODE, F.col("conv_id").cast("string").alias("conv_id")).mapInPandas(
        digest, "f1 long, f2 long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, most: int = MOST) -> DataFrame:
    """One row per distinct beginning of ``turns`` (``conv_id, turn, role, text``), the empty one included.

    A node is known by its smallest ``conv_id`` and its ``depth``. Further
    columns: ``parent_conv_id``, null for the root; ``n_convs``, the
    conversations that begin so; ``n_children``; ``n_leaves``, the nodes below
    or at it without children; ``saved_tokens``, the words that need not be
    read again below or at it when equal beginnings are read once; and
    ``ends_sha256``, a digest of the conversations that end there.

    Turns are ordered by ``turn``, null first, and equal ones by content. A
    null role or text is empty. Rows without ``conv_id`` belong to no
    conversation. ``conversations`` may list more, which have no turns.
    """
    blocks = materialize(turn_blocks(turns, turns if conversations is None else conversations), "turn-blocks")
    nodes = materialize(roll_up(blocks, {"conv_id": "min(conv_id)", "n_convs": "count(*)"}), "nodes")

    # A conversation is the smallest one of its nodes from some depth on, or nowhere.
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(f).alias(p) for f, p in zip(NODE, PARENT, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    parents = materialize(parents.join(children, PARENT), "parents")
    counted = parents.select(*[F.col(p).alias(f) for f, p in zip(NODE, PARENT, strict=True)], "n_children")
    first = nodes.join(counted, NODE, "left").groupBy("conv_id").agg(
        F.min_by("words_above", "depth").alias("words_shared"), F.count_if(F.col("n_children").isNull()).alias("leaf"))
    words = F.greatest(F.col("before")["words"], *[F.col(t)["words"] for t in TURNS])
    tips = blocks.groupBy("conv_id").agg(
        F.max(words).alias("words"), F.max_by(F.struct(*[_node(k, TURNS).alias(f) for k, f in enumerate(NODE, 1)]), "block").alias("tip"))
    whole = materialize(tips.join(first, "conv_id", "left").select(
        "conv_id", "tip.*", F.coalesce("words_shared", "words").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")),
        "conversations")

    found = roll_up(blocks.join(whole.select("conv_id", "shared", "leaf"), "conv_id"), {
        "conv_id": "min(conv_id)", "n_convs": "count(*)", "n_leaves": "sum(leaf)",
        "others_shared": "sum(shared) - min_by(shared, conv_id)"})
    found = found.withColumn("saved_tokens", F.col("others_shared") - (F.col("n_convs") - 1) * F.col("words_above"))
    placed = join_counted(found.where("depth > 0"), parents, PARENT, most, "n_children").drop("n_children")
    placed = placed.unionByName(found.where("depth = 0"), allowMissingColumns=True)
    return placed.join(counted, NODE, "left").join(end_digests(whole), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
