"""SimHash groups and benchmark passages against brute-force versions."""

import random
import re

import numpy as np
import xxhash

from quarry.llm import simhash
from quarry.llm.decontamination import drop_contaminated, find_benchmark_passages, tiles


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest index of each value's component, comparing all pairs."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [rng.choice("red blue old new big cat dog sun sea sky".split()) for _ in range(400)]
    texts = [None, "", "\t", "One", "one", "one two three", "É É é", "x" * 20_000]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"{i}w{k}" for k in range(30)) for i in range(40)] + texts[-3:]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = sorted(simhash.near_duplicate_groups(rows).collect())
    values = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{v:016x}" for v in values]
    assert [r.component_id for r in got] == plain_groups(values)
    kept = simhash.keep_one_per_group(rows.union(rows)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(plain_groups(values)))
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


def test_every_close_pair_meets_at_an_anchor():
    rng = np.random.default_rng(6)
    values = rng.integers(-2**63, 2**63 - 1, 3000, np.int64)
    near = values.copy()
    for _ in range(4):
        near ^= np.int64(1) << rng.integers(0, 63, len(near))
    row, anchor, home = simhash.anchors(values)
    homes = set(zip(row[home].tolist(), anchor[home].tolist()))
    row, anchor, _ = simhash.anchors(near)
    met = {r for r, a in zip(row.tolist(), anchor.tolist()) if (r, a) in homes}
    assert len(met) == len(values)


def test_crowded_anchors_keep_their_links(spark):
    values = [(5 ^ (1 << a) ^ (1 << b),) for a in range(0, 60, 3) for b in range(a)]
    fps = spark.createDataFrame(values, "fp long").distinct()

    def groups(cell_rows):
        links = simhash.fingerprint_links(fps, cell_rows)
        return sorted(simhash.connected_components(links, "a", "b").collect())

    assert groups(20) == groups(10**6) and len(groups(20)) == fps.count()


def test_tiles_take_the_longest_first():
    item, text = "a b c d e f g h".split(), "e f g h x a b c d e f".split()
    pairs = [(i, j) for i in range(7) for j in range(10) if item[i:i + 2] == text[j:j + 2]]
    assert tiles(pairs, 2) == [(0, 5, 6), (6, 2, 2)]


def test_passages_are_found_in_any_order(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    half, other = " ".join(item[:6]), " ".join(item[6:])
    filler = " ".join(f"f{i}" for i in range(500_000))
    docs = [(1, f"x {half} {other} y"), (2, f"{other.upper()}, and -- {half}!"), (3, f"{half} only"), (4, None), (5, ""),
            (6, f"{filler} {half} {other} {filler}"), (7, " ".join(item[:4] + ["no"] + item[5:8])), (1, f"{half} {other}")]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, ""), (12, "too short")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.covered_words, r.tiles) for r in find_benchmark_passages(docs, bench).collect())
    assert got == [(1, 9, 12, 1), (1, 9, 12, 1), (2, 9, 12, 2), (3, 9, 6, 1), (6, 9, 12, 1)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [4, 5, 7]
    assert drop_contaminated(docs, bench.limit(0)).count() == docs.count()
