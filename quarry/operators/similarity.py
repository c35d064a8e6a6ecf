"""User-based collaborative filtering as joins, aggregates and windows.

Input everywhere is a ratings table ``(user_id, movie_id, rating)`` with at
most one row per user and movie (see ``mean_ratings``). Similarity is the
cosine of two users' raw ratings over the movies both rated, with norms taken
over those co-rated movies only; neighbours are weighted by
``floor(similarity * 1e9 + 0.5)`` so that sums and tie-breaks are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quarry.operators.ranking import top_k_per_group
from quarry.operators.sizing import broadcast_if_small, materialize
from quarry.operators.skew import DEFAULT_ROWS_PER_BUCKET, salted_join, self_pairs

# Scale of the integer neighbour weight: weight = floor(similarity * 1e9 + 0.5).
WEIGHT_SCALE = 1_000_000_000
# User pairs, and co-ratings, that one task of the similarity search sums up, and ratings that it holds.
PAIRS_PER_CELL = 100_000_000
CO_RATINGS_PER_CELL = 100_000_000
RATINGS_PER_CELL = 8_000_000
# Pairs that such a task returns together.
PAIRS_AT_ONCE = 500_000
# Ratings that one task holds at a time to answer its users, and answers that it returns together.
RATINGS_PER_BLOCK = 8_000_000
ANSWERS_AT_ONCE = 500_000


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the mean of that user's ratings of the movie."""
    return ratings.groupBy("user_id", "movie_id").agg(
        (F.sum("rating") / F.count("*")).alias("rating")
    )


def users_with_min_movies(r: DataFrame, min_movies: int) -> DataFrame:
    """Ratings of users who rated at least ``min_movies`` movies.

    A pair of users cannot share ``min_movies`` movies unless both rated that
    many, so this filter is exact for neighbour searches and shrinks the
    pair join before it runs.
    """
    if min_movies <= 1:
        return r
    eligible = (
        r.groupBy("user_id").agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= min_movies).select("user_id")
    )
    return r.join(eligible, "user_id", "left_semi")


def co_ratings(r: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per pair ``user_a < user_b`` and movie both rated: ``rating_a``, ``rating_b``."""
    pairs = self_pairs(r, key="movie_id", member="user_id", payload=["rating"],
                       rows_per_bucket=rows_per_bucket)
    return pairs.select(
        F.col("user_id_a").alias("user_a"),
        F.col("user_id_b").alias("user_b"),
        "movie_id",
        "rating_a",
        "rating_b",
    )


def rating_lists(r: DataFrame) -> DataFrame:
    """Per user: aligned arrays ``movie_ids`` and ``ratings`` by movie id, so that sums do not depend on the order."""
    both = r.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("_l"))
    return both.select("user_id", F.col("_l.movie_id").alias("movie_ids"), F.col("_l.rating").alias("ratings"))


def _blocks_of_users(r: DataFrame, pairs_per_cell: int) -> int:
    """Into how many blocks to divide the users, so that no two have too many pairs, co-ratings or ratings."""
    n, co = r.groupBy("movie_id").agg(F.count("*").alias("_n")).agg(
        F.sum("_n"), F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()
    users = r.select("user_id").distinct().count()
    cells = max(int(r.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                min(co or 0, users * (users - 1) / 2) / pairs_per_cell, (co or 0) / CO_RATINGS_PER_CELL)
    return math.ceil(max(math.sqrt(2 * cells), 2 * (n or 0) / RATINGS_PER_CELL))


def _cosines_in_cell(batches: Iterator[pa.RecordBatch], min_common: int) -> Iterator[pa.RecordBatch]:
    """Cosines of the users marked ``first`` with those marked ``second``, one user after the other.

    Only one user's sums are held at a time, so memory does not depend on the number of pairs.
    """
    cell = pa.Table.from_batches(batches)
    users, first, second = (cell[c].to_numpy() for c in ("user_id", "first", "second"))
    ends = np.cumsum(pc.list_value_length(cell["movie_ids"]).to_numpy())
    ratings = pc.list_flatten(cell["ratings"]).to_numpy()
    _, movies = np.unique(pc.list_flatten(cell["movie_ids"]).to_numpy(), return_inverse=True)
    # The second users' ratings by movie; users are numbered by their place among these users.
    row = np.repeat(np.arange(len(users)), np.diff(ends, prepend=0))
    theirs = np.flatnonzero(second[row])
    theirs = theirs[np.argsort(movies[theirs], kind="stable")]
    rater, their_rating, others = (np.cumsum(second) - 1)[row[theirs]], ratings[theirs], users[second]
    raters = np.bincount(movies[theirs], minlength=movies.max(initial=0) + 1)
    starts = np.cumsum(raters) - raters
    found, n_found = [], 0
    for i in np.flatnonzero(first):
        mine = slice(ends[i - 1] if i else 0, ends[i])
        n = raters[movies[mine]]
        at = np.repeat(starts[movies[mine]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        a, b, other = np.repeat(ratings[mine], n), their_rating[at], rater[at]
        common = np.bincount(other, minlength=len(others))
        # Users marked both ways meet twice, and themselves.
        pairs = np.flatnonzero((common >= max(1, min_common)) & ((others > users[i]) | ~(first[i] & second[i])))
        dot, norm_a, norm_b = (np.bincount(other, v, len(others))[pairs] for v in (a * b, a * a, b * b))
        with np.errstate(all="ignore"):
            norm = np.sqrt(norm_a) * np.sqrt(norm_b)
            similarity = np.where(norm == 0, 0.0, dot / norm)
        found.append((np.minimum(others[pairs], users[i]), np.maximum(others[pairs], users[i]), similarity, common[pairs]))
        n_found += len(pairs)
        if n_found >= PAIRS_AT_ONCE:
            yield _pair_batch(found)
            found, n_found = [], 0
    if found:
        yield _pair_batch(found)


def _pair_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                      ["user_a", "user_b", "similarity", "n_common"])


def cosine_from_co_ratings(co: DataFrame, left: str = "user_a", right: str = "user_b") -> DataFrame:
    """Cosine similarity and co-rated count per pair; 0 when a norm is 0."""
    agg = co.groupBy(left, right).agg(
        F.sum(F.col("rating_a") * F.col("rating_b")).alias("_dot"),
        F.sum(F.col("rating_a") * F.col("rating_a")).alias("_na"),
        F.sum(F.col("rating_b") * F.col("rating_b")).alias("_nb"),
        F.count("*").alias("n_common"),
    )
    denominator = F.sqrt("_na") * F.sqrt("_nb")
    similarity = F.when(denominator == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("_dot"), denominator)
    )
    return agg.select(left, right, similarity.alias("similarity"), "n_common")


def user_cosine(r: DataFrame, pairs_per_cell: int = PAIRS_PER_CELL, min_common: int = 1) -> DataFrame:
    """``user_a < user_b``, ``similarity``, ``n_common`` for pairs sharing ``min_common`` movies.

    Co-ratings are many more than ratings, so they are summed up where they
    are made. The users are divided into blocks by a hash, and every two
    blocks form a cell. A user's ratings go as one row to each cell of the
    user's block, and each cell yields the pairs between its two blocks.
    """
    blocks = _blocks_of_users(r, pairs_per_cell)
    own, other = F.col("_own"), F.col("_other")
    low, high = F.least(own, other), F.greatest(own, other)
    placed = rating_lists(r).withColumn("_own", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")).select(
        (F.floor(high * (high + 1) / 2).cast("int") + low).alias("cell"), (own <= other).alias("first"),
        (own >= other).alias("second"), "user_id", "movie_ids", "ratings")

    def cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cosines_in_cell(batches, min_common)

    return placed.repartitionById(blocks * (blocks + 1) // 2, F.col("cell")).groupBy("cell").applyInArrow(
        cosines, "user_a long, user_b long, similarity double, n_common long")


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Each pair row once per user: ``user_id``, ``neighbor_id``, similarity, n_common.

    Written as one generator over a two-element array, so the input is read
    once (a union of the two directions in a single pass).
    """
    both = F.array(
        F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("neighbor_id"),
                 "similarity", "n_common"),
        F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("neighbor_id"),
                 "similarity", "n_common"),
    )
    return pairs.select(F.inline(both))


def similarities_for_users(
    r: DataFrame, users: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Directed similarities ``user_id -> neighbor_id`` for the listed users only.

    Only the requested users' ratings are paired with everyone's, so the work
    is proportional to those users' co-ratings instead of all pairs.
    """
    mine = r.join(users.select("user_id").distinct(), "user_id", "left_semi").select(
        F.col("user_id"), "movie_id", F.col("rating").alias("rating_a")
    )
    theirs = r.select(
        F.col("user_id").alias("neighbor_id"), "movie_id", F.col("rating").alias("rating_b")
    )
    co = salted_join(mine, theirs, "movie_id", "neighbor_id", rows_per_bucket)
    co = co.where(F.col("user_id") != F.col("neighbor_id"))
    return cosine_from_co_ratings(co, "user_id", "neighbor_id")


def top_neighbors(sym: DataFrame, min_common: int = 10, k: int = 200) -> DataFrame:
    """Per user, the ``k`` heaviest neighbours among pairs with ``n_common >= min_common``."""
    qualified = sym.where(F.col("n_common") >= min_common).withColumn(
        "weight", F.floor(F.col("similarity") * F.lit(float(WEIGHT_SCALE)) + F.lit(0.5)).cast("bigint")
    )
    ranked = top_k_per_group(
        qualified, ["user_id"], [F.col("weight").desc(), F.col("neighbor_id").asc()], k
    )
    return ranked.select("user_id", "rank", "neighbor_id", "similarity", "weight", "n_common")


def neighbor_ratings(
    neighbors: DataFrame, r: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Every rating of every top neighbour, with the neighbour's weight."""
    left = neighbors.select("user_id", "neighbor_id", "weight")
    right = r.select(F.col("user_id").alias("neighbor_id"), "movie_id", "rating")
    joined = salted_join(left, right, "neighbor_id", "movie_id", rows_per_bucket)
    return joined.select("user_id", "neighbor_id", "movie_id", "rating", "weight")


def _user_blocks(df: DataFrame, rows: int, rows_per_block: int) -> int:
    """Into how many blocks to divide the users, each for one task. Few, as each gets a copy of all ratings."""
    return max(1, min(rows, 3 * df.sparkSession.sparkContext.defaultParallelism), math.ceil(rows / rows_per_block))


def _hashed(column: str, n: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")


def _placed(asking: DataFrame, asked: DataFrame, blocks: int, parts: int) -> DataFrame:
    """``asking`` by blocks of users, each block with all rows of ``asked``, part after part.

    Both have ``user_id`` and aligned arrays ``ids`` and ``values``; ``asked``
    has the column ``part``, and may have a ``user_block`` that alone needs
    the row. Those who ask come after the rows of each part, so a task needs
    to hold one part only.
    """
    home = F.coalesce("user_block", F.lit(-1)) if "user_block" in asked.columns else F.lit(-1)
    everywhere = F.sequence(F.lit(0), F.lit(blocks - 1))
    sent = asked.withColumn("user_block", F.explode(F.when(home < 0, everywhere).otherwise(F.array(home)))).withColumn(
        "asks", F.lit(False))
    users = asking.withColumn("user_block", _hashed("user_id", blocks)).withColumn("asks", F.lit(True)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return sent.unionByName(users, allowMissingColumns=True).repartitionById(blocks, F.col("user_block")).sortWithinPartitions(
        "user_block", "part", "asks")


def _answers(
    rows: Iterator[tuple[pa.Array, ...]], prepare: Callable[[pa.Table], Callable[..., tuple[np.ndarray, ...]]], kind: pa.DataType
) -> Iterator[pa.Array]:
    """A list for each user who asks, and null for each row that is asked.

    ``prepare`` takes the rows of one part and returns the function that
    answers one user from them.
    """
    held, now, answer = [], None, None
    for batch in rows:
        table = pa.table(list(batch), ["user_block", "part", "asks", "own", "user_id", "ids", "values"])
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("user_block", "part", "asks")])
        ends = [*(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        start = 0
        for end in ends:
            run, place = table.slice(start, end - start), tuple(keys[:2, start]) if end > start else now
            if place != now:
                held, now, answer = [], place, None
            if end > start and not keys[2, start]:
                held.append(run)
                yield pa.nulls(end - start, kind)
            elif end > start:
                if answer is None:
                    answer = prepare(pa.concat_tables([*held, table.slice(0, 0)]))
                    held = []
                yield from _answer_lists(run, answer, kind)
            start = end


def _answer_lists(run: pa.Table, answer: Callable[..., tuple[np.ndarray, ...]], kind: pa.DataType) -> Iterator[pa.Array]:
    ends, ids, values = _flat(run)
    found, sizes = [], [0]
    for i, user in enumerate(run["user_id"].to_numpy()):
        mine = slice(ends[i - 1] if i else 0, ends[i])
        found.append(answer(user, ids[mine], values[mine]))
        sizes.append(len(found[-1][0]))
        if sum(sizes) >= ANSWERS_AT_ONCE or i + 1 == run.num_rows:
            columns = [pa.array(np.concatenate(c), f.type, from_pandas=True) for c, f in zip(
                zip(*found, strict=True), kind.value_type, strict=True)]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(
                columns, fields=list(kind.value_type)))
            found, sizes = [], [0]


def _flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's list ends, and all ``ids`` and ``values`` in a row."""
    return (np.cumsum(pc.list_value_length(rows["ids"]).to_numpy(), dtype=np.int64),
            pc.list_flatten(rows["ids"]).to_numpy(), pc.list_flatten(rows["values"]).to_numpy())


def _best(value: np.ndarray, ids: np.ndarray, n: int | None) -> np.ndarray:
    """Places of the ``n`` highest values, ties by the smaller id."""
    if n is None or len(value) <= n:
        return np.arange(len(value))
    value = np.where(np.isnan(value), np.inf, value)
    least = np.partition(value, -n)[-n]
    best = np.flatnonzero(value >= least)
    return best[np.lexsort((ids[best], -value[best]))[:n]] if np.isfinite(least) else best


def _places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the ordered ``known``, and where."""
    at = np.searchsorted(known, wanted)
    found = at < len(known)
    found[found] = known[at[found]] == wanted[found]
    return found, at[found]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges of these lengths, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


NEIGHBOR_LIST = pa.list_(pa.struct([("neighbor_id", pa.int64()), ("similarity", pa.float64()), ("n_common", pa.int64())]))
SCORE_LIST = pa.list_(pa.struct([("movie_id", pa.int64()), ("score", pa.float64()), ("n_neighbors", pa.int64()),
                                 ("own_rating", pa.float64())]))


def _neighbor_search(part: pa.Table, min_common: int, k: int) -> Callable[..., tuple[np.ndarray, ...]]:
    """Finds the ``k`` heaviest neighbours of a user among the users of ``part``."""
    users = part["user_id"].to_numpy()
    ends, ids, values = _flat(part)
    by_movie = np.argsort(ids, kind="stable")
    movies, starts, raters = np.unique(ids[by_movie], return_index=True, return_counts=True)
    rater, rating = np.repeat(np.arange(len(users)), np.diff(ends, prepend=0))[by_movie], values[by_movie]

    def answer(user: int, mine: np.ndarray, ratings: np.ndarray) -> tuple[np.ndarray, ...]:
        found, at = _places(movies, mine)
        n = raters[at]
        shared = _ranges(starts[at], n)
        other = rater[shared]
        common = np.bincount(other, minlength=len(users))
        enough = (common >= max(1, min_common)) & (users != user)
        pairs, near = np.flatnonzero(enough), enough[other]
        other, a, b = other[near], np.repeat(ratings[found], n)[near], rating[shared[near]]
        dot, norm_a, norm_b = (np.bincount(other, v, len(users))[pairs] for v in (a * b, a * a, b * b))
        with np.errstate(all="ignore"):
            norm = np.sqrt(norm_a) * np.sqrt(norm_b)
            similarity = np.where(norm == 0, 0.0, dot / norm)
        best = _best(np.floor(similarity * WEIGHT_SCALE + 0.5), users[pairs], k)
        return users[pairs][best], similarity[best], common[pairs][best]

    return answer


def _scoring(part: pa.Table, n: int | None, unseen: bool) -> Callable[..., tuple[np.ndarray, ...]]:
    """Scores a user's candidates among the movies of ``part``, from the neighbours and their weights."""
    own = part["own"].to_numpy()
    all_ends, all_ids, values = _flat(part)
    movies, movie = np.unique(all_ids, return_inverse=True)
    starts, lengths = all_ends - np.diff(all_ends, prepend=0), np.diff(all_ends, prepend=0)
    users = part["user_id"].to_numpy()
    theirs = np.flatnonzero(~own)[np.argsort(users[~own], kind="stable")]
    rated = {int(users[i]): slice(starts[i], all_ends[i]) for i in np.flatnonzero(own)}
    place, own_rating = np.zeros(len(movies), np.int64), np.full(len(movies), np.nan)

    def answer(user: int, neighbors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        found, at = _places(users[theirs], neighbors)
        rows = theirs[at]
        given = _ranges(starts[rows], lengths[rows])
        weight, candidate = np.repeat(weights[found], lengths[rows]), movie[given]
        # Ratings of the same movie are summed up at the place of one of them.
        place[candidate] = np.arange(len(given))
        same = place[candidate]
        total = np.bincount(same, weight, len(given))
        scored = np.flatnonzero(total)
        score = np.bincount(same, weight * values[given], len(given))[scored] / total[scored]
        count, candidate = np.bincount(same, minlength=len(given))[scored], candidate[scored]
        mine = rated.get(int(user), slice(0, 0))
        own_rating[movie[mine]] = values[mine]
        seen = own_rating[candidate]
        own_rating[movie[mine]] = np.nan
        left = np.flatnonzero(np.isnan(seen)) if unseen else np.arange(len(seen))
        if n is None:
            # Equal values one after the other make the many rows of all candidates smaller in files.
            best = left[np.lexsort((candidate[left], score[left], count[left]))]
        else:
            best = left[_best(score[left], movies[candidate[left]], n)]
        return movies[candidate[best]], score[best], count[best], seen[best]

    return answer


def _asked(placed: DataFrame, prepare: Callable[[pa.Table], Callable[..., tuple[np.ndarray, ...]]], kind: pa.DataType) -> DataFrame:
    """``user_block``, ``user_id`` and the columns of the users' answers."""
    def answers(rows: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _answers(rows, prepare, kind)

    answers.__annotations__ = {"rows": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    own = F.col("own") if "own" in placed.columns else F.lit(False)
    # The answers depend on the order of rows, which is only kept for a function that is not deterministic.
    found = F.arrow_udf(answers, from_arrow_type(kind)).asNondeterministic()(
        "user_block", "part", "asks", F.coalesce(own, F.lit(False)), "user_id", "ids", "values")
    return placed.select("user_block", "user_id", found.alias("_found")).select("user_block", "user_id", F.inline("_found"))


def nearest_users(
    r: DataFrame, min_common: int = 10, k: int = 200, users: DataFrame | None = None, ratings_per_block: int = RATINGS_PER_BLOCK
) -> DataFrame:
    """Similarities ``user_id -> neighbor_id`` that can be among a user's ``k`` heaviest, for ``top_neighbors``.

    There are many more similar pairs than neighbours. So each task compares
    its own users with all others, part after part, and returns the best
    ``k`` of each part only.
    """
    lists = materialize(rating_lists(r).select("user_id", F.col("movie_ids").alias("ids"), F.col("ratings").alias("values")),
                        "rating-lists")
    n = lists.agg(F.sum(F.size("ids"))).first()[0] or 0
    parts = max(1, math.ceil(n / ratings_per_block))
    asking = lists if users is None else lists.join(users.select("user_id").distinct(), "user_id", "left_semi")
    placed = _placed(asking, lists.withColumn("part", _hashed("user_id", parts)), _user_blocks(r, n, ratings_per_block), parts)
    return _asked(placed, lambda part: _neighbor_search(part, min_common, k), NEIGHBOR_LIST).drop("user_block")


def neighbor_ratings_by_user(
    neighbors: DataFrame, r: DataFrame, own: DataFrame | None = None, ratings_per_block: int = RATINGS_PER_BLOCK
) -> DataFrame:
    """``neighbor_ratings`` as lists, with all that a user needs in one partition, for ``predict_ratings``.

    The column ``user_block`` names the partition. Each holds the neighbours
    of its users and everyone's ratings, ordered by parts of the movies.
    ``own`` adds ratings of the users themselves.
    """
    pairs = neighbors.groupBy("user_id").agg(F.collect_list(F.struct("neighbor_id", "weight")).alias("_l")).select(
        "user_id", F.col("_l.neighbor_id").alias("ids"), F.col("_l.weight").cast("array<double>").alias("values"))
    blocks = _user_blocks(r, neighbors.count(), ratings_per_block)
    parts = max(1, math.ceil(r.count() / ratings_per_block))

    def by_part(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy("user_id", _hashed("movie_id", parts).alias("part")).agg(
            F.collect_list("movie_id").alias("ids"), F.collect_list("rating").alias("values"))

    asked = by_part(r)
    if own is not None:
        asked = asked.withColumn("own", F.lit(False)).unionByName(
            by_part(own).withColumn("own", F.lit(True)).withColumn("user_block", _hashed("user_id", blocks)), allowMissingColumns=True)
    return _placed(pairs, asked, blocks, parts)


def predict_ratings(nr: DataFrame, n: int | None = None, unseen: bool = False) -> DataFrame:
    """Similarity-weighted mean rating per (user, movie); zero weight sums are dropped.

    ``nr`` comes from ``neighbor_ratings`` or ``neighbor_ratings_by_user``.
    The latter's scores keep ``user_block``, and ``own_rating`` if the users'
    own ratings were added. For them, ``n`` leaves out scores that cannot be
    among a user's ``n`` best, and ``unseen`` movies that the user has rated.
    """
    if "user_block" in nr.columns:
        scores = _asked(nr, lambda part: _scoring(part, n, unseen), SCORE_LIST)
        return scores.select("user_id", "movie_id", "score", "n_neighbors", "user_block",
                             *[c for c in ("own_rating",) if "own" in nr.columns])
    agg = nr.groupBy("user_id", "movie_id").agg(
        F.sum(F.col("weight") * F.col("rating")).alias("_num"),
        F.sum("weight").alias("_den"),
        F.count("*").alias("n_neighbors"),
    )
    return agg.where(F.col("_den") != 0).select(
        "user_id", "movie_id", (F.col("_num") / F.col("_den")).alias("score"), "n_neighbors")


def exclude_rated(pred: DataFrame, r: DataFrame) -> DataFrame:
    """Drop candidates the user has already rated: those with an ``own_rating``, or else those in ``r``."""
    if "own_rating" in pred.columns:
        return pred.where(F.col("own_rating").isNull())
    return pred.join(r.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")


def _ranked(scores: pa.Table, n: int) -> pa.RecordBatch:
    """The ``n`` best rows of each user, ranked from 1."""
    user, movie, score = (scores[c].to_numpy() for c in ("user_id", "movie_id", "score"))
    order = np.lexsort((movie, -score, ~np.isnan(score), user))
    _, first, count = np.unique(user[order], return_index=True, return_counts=True)
    rank = np.arange(len(order)) - np.repeat(first, count) + 1
    best = order[rank <= n]
    return pa.RecordBatch.from_arrays([pa.array(user[best]), pa.array(rank[rank <= n], pa.int32()), pa.array(movie[best]),
                                       pa.array(score[best])], ["user_id", "rank", "movie_id", "score"])


def top_recommendations(pred: DataFrame, n: int = 30) -> DataFrame:
    """Each user's ``n`` best candidates. Scores that name a ``user_block`` are ranked where they are."""
    if "user_block" not in pred.columns:
        ranked = top_k_per_group(pred, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], n)
        return ranked.select("user_id", "rank", "movie_id", "score")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the rows read so far, only the best are held.
        held, new = [], 0
        for batch in batches:
            held.append(batch)
            new += batch.num_rows
            if new >= ANSWERS_AT_ONCE:
                held, new = [_ranked(pa.Table.from_batches(held), n).select(["user_id", "movie_id", "score"])], 0
        if held:
            yield _ranked(pa.Table.from_batches(held), n)

    return pred.select("user_id", "movie_id", "score").mapInArrow(best, "user_id long, rank int, movie_id long, score double")


def movie_titles(movies: DataFrame) -> DataFrame:
    """One title per movie id: the greatest in code-point order."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def attach_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    titles = broadcast_if_small(movie_titles(movies))
    joined = recs.join(titles, "movie_id", "left")
    return joined.select("user_id", "rank", "movie_id", "title", "score")


def find_neighbors(
    r: DataFrame,
    *,
    min_common: int = 10,
    k: int = 200,
    users: DataFrame | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Top neighbours of all users, or of ``users`` only, as a stored table.

    Both the ratings to pair and the result are stored: the joins that read
    them measure them first, and would otherwise compute them again.
    """
    pruned = materialize(users_with_min_movies(r, min_common), "paired-ratings")
    if users is not None and 2 * users.distinct().count() < pruned.select("user_id").distinct().count():
        sym = similarities_for_users(pruned, users, rows_per_bucket)
    else:
        sym = nearest_users(pruned, min_common, k, users)
    return materialize(top_neighbors(sym, min_common, k), "neighbors")


def recommend(
    r: DataFrame,
    movies: DataFrame,
    *,
    min_common: int = 10,
    k: int = 200,
    n: int = 30,
    exclude_seen: bool = False,
    users: DataFrame | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """The whole recommender: ``user_id, rank, movie_id, title, score``.

    With ``users``, only those users' lists are computed; their neighbours
    still come from every user.
    """
    neighbors = find_neighbors(r, min_common=min_common, k=k, users=users, rows_per_bucket=rows_per_bucket)
    return recommend_from(neighbors, r, movies, n=n, exclude_seen=exclude_seen)


def recommend_from(
    neighbors: DataFrame,
    r: DataFrame,
    movies: DataFrame,
    *,
    n: int = 30,
    exclude_seen: bool = False,
) -> DataFrame:
    """Recommendation lists of the users who have rows in ``neighbors``.

    The lists are stored before titles are added, so reading the result again does not score again.
    """
    pred = predict_ratings(neighbor_ratings_by_user(neighbors, r, own=r if exclude_seen else None), n, exclude_seen)
    if exclude_seen:
        pred = exclude_rated(pred, r)
    return attach_titles(materialize(top_recommendations(pred, n), "recommendations"), movies)


def user_history(r: DataFrame) -> DataFrame:
    """Per user: aligned ``movie_ids`` and ``ratings`` ordered by movie id."""
    agg = r.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("_h")
    )
    return agg.select(
        "user_id",
        F.col("_h.movie_id").alias("movie_ids"),
        F.col("_h.rating").alias("ratings"),
        F.size("_h").cast("bigint").alias("n_movies"),
    )
