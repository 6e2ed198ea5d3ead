"""Item-based collaborative filtering: co-ratings, norms, neighbours, scores and metrics.

The heavy step is pairing the items of each user: d training ratings yield d(d-1) ordered pairs.
Pairs are formed once per unordered pair on integer indices. Each rating travels to its item with
the user's ratings of smaller indices, which are the more frequent items, and is paired there. So
all users of a pair meet in one task, and the pairs themselves are never shuffled before they are
summed up; the mirror image is added after that.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.numbering import top_n_per_group
from platewise.session import free_unused, materialize

TOP_SIMILAR = 30
MIN_COMMON_USERS = 2
TOP_RECOMMEND = 10
RANK_DECIMALS = 9
# Training rows of one user that one task pairs at most (longer lists are cut).
SPLIT_ROWS = 5000
# Pairs that one task sums up, so that they fit into its memory.
TASK_PAIRS = 2_000_000
# Pairs that are on disk at a time while neighbours are sought, about 5 bytes each.
ROUND_PAIRS = 80_000_000
# Training rows whose candidates one task scores, so that their sums fit into its memory.
USER_ROWS = 20_000
# Training rows of the users whose recommendations are sought at a time. Their neighbour lists are on disk then.
ROUND_ROWS = 1_500_000
# Meals asked for that travel with each rating of a user; more take more room than the rating's neighbour list.
MOST_ASKED = 100


def co_ratings(train: DataFrame, split_rows: int = SPLIT_ROWS, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Ordered item pairs (i, j), i != j, with common_users and rating_dot over shared users.

    ``train`` holds (user_index, meal_index, rating). No support threshold is applied.
    A list of more than ``split_rows`` items is cut into slices, and each pair of slices is one row of
    its own, so no task pairs more than so many items with as many others for one user.
    """
    return co_rating_rounds(train, None, split_rows, task_pairs)[0]


def co_rating_rounds(train: DataFrame, round_pairs: int | None = ROUND_PAIRS, split_rows: int = SPLIT_ROWS,
                     task_pairs: int = TASK_PAIRS) -> list[DataFrame]:
    """The rows of ``co_ratings``, dealt into tables that are each summed up from about ``round_pairs`` pairs.

    Both directions of a pair are in one table, and in no other. None gives one table.
    """
    rows = train.select(F.col("user_index").alias("u"), F.col("meal_index").alias("item"),
                        F.col("rating").cast("double").alias("r")).filter("u IS NOT NULL AND item IS NOT NULL")
    # By rating first: equal ratings in a row take hardly any room once compressed.
    lists = materialize(rows.groupBy("u").agg(F.sort_array(F.collect_list(F.struct("r", "item"))).alias("rated")))
    size = F.size("rated").cast("long")
    pairs = lists.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    rounds = max(1, math.ceil(pairs / round_pairs)) if round_pairs else 1
    parts = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / rounds / task_pairs))

    def slices(name: str):
        return F.explode(F.transform(F.sequence(F.lit(0), F.ceil(size / split_rows).cast("int") - 1),
                                     lambda k: F.slice("rated", k * split_rows + 1, split_rows))).alias(name)

    long = lists.filter(size > split_rows).select("rated", slices("own")).select("own", slices("near"))
    both = lists.filter(size <= split_rows).select(F.col("rated").alias("own"), F.col("rated").alias("near")).unionByName(
        long.repartition(parts))
    before = F.filter("near", lambda x: x["item"] < F.col("own.item"))

    def of_round(at: int) -> DataFrame:
        own = F.filter("own", lambda x: F.pmod(x["item"], F.lit(rounds)) == at) if rounds > 1 else F.col("own")
        return _summed_pairs(both.select("near", F.explode(own).alias("own"))
                             .select(F.col("own.item").alias("i"), F.col("own.r").alias("ri"), before.alias("near"))
                             .filter(F.size("near") > 0)
                             .select("i", "ri", F.col("near.item").alias("items"), F.col("near.r").alias("ratings"))
                             .repartition(parts, "i"))

    return [of_round(at) for at in range(rounds)]


def _summed_pairs(sent: DataFrame) -> DataFrame:
    """``co_ratings`` of items that have met the other items of their users."""
    half = (sent.select("i", "ri", "ratings", F.posexplode("items").alias("at", "j"))
            .groupBy("i", "j")
            .agg(F.count(F.lit(1)).alias("common_users"),
                 F.sum(F.col("ri") * F.get("ratings", F.col("at"))).alias("rating_dot")))
    # Both directions from the one reduction: no second join.
    mirrored = F.array(F.struct(F.col("i").alias("i"), F.col("j").alias("j")),
                       F.struct(F.col("j").alias("i"), F.col("i").alias("j")))
    return (half.select(F.explode(mirrored).alias("p"), "common_users", "rating_dot")
            .select("p.i", "p.j", "common_users", "rating_dot"))


def item_norms(train: DataFrame) -> DataFrame:
    """Per item: training row count and the Euclidean norm of all its training ratings."""
    return train.groupBy("meal_index").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sqrt(F.sum(F.col("rating").cast("double") * F.col("rating").cast("double"))).alias("norm"))


def pair_similarities(pairs: DataFrame, norms: DataFrame, min_common: int = MIN_COMMON_USERS) -> DataFrame:
    """Uncentred cosine per ordered pair with enough support and positive norms."""
    # One row per meal. Stored, its size is known, and Spark broadcasts it if it is small enough.
    small = materialize(norms.select("meal_index", "norm"))
    n_i = small.select(F.col("meal_index").alias("i"), F.col("norm").alias("norm_i"))
    n_j = small.select(F.col("meal_index").alias("j"), F.col("norm").alias("norm_j"))
    supported = pairs.filter(F.col("common_users") >= min_common)
    return (supported.join(n_i, "i").join(n_j, "j")
            .filter((F.col("norm_i") > 0) & (F.col("norm_j") > 0))
            .select("i", "j", "common_users",
                    (F.col("rating_dot") / (F.col("norm_i") * F.col("norm_j"))).alias("similarity")))


def itemcf_similarities(train: DataFrame, meal_ids: DataFrame, n: int = TOP_SIMILAR,
                        min_common: int = MIN_COMMON_USERS, round_pairs: int = ROUND_PAIRS) -> DataFrame:
    """Top ``n`` neighbours per meal: similarity (9 decimals) desc, common_users desc, id asc.

    ``meal_ids`` maps meal_index to meal_id (one row per meal). Of many pairs, ``round_pairs`` at a time are
    looked at, and only each meal's ``n`` best of them stay on disk.
    """
    rounds, norms = co_rating_rounds(train, round_pairs), item_norms(train)
    if len(rounds) > 1:
        norms = materialize(norms)
        free_unused(train.sparkSession)
    ids = meal_ids.select("meal_index", "meal_id")
    ids_i = ids.select(F.col("meal_index").alias("i"), "meal_id")
    ids_j = ids.select(F.col("meal_index").alias("j"), F.col("meal_id").alias("similar_meal_id"))
    order = [F.round("similarity", RANK_DECIMALS).desc(), F.col("common_users").desc(),
             F.col("similar_meal_id").asc()]

    def best(pairs: DataFrame) -> DataFrame:
        named = pair_similarities(pairs, norms, min_common).join(ids_i, "i").join(ids_j, "j")
        return top_n_per_group(named, ["i"], order, n)

    found = best(rounds[0])
    if len(rounds) > 1:
        found = materialize(found)
        for pairs in rounds[1:]:
            free_unused(train.sparkSession)
            found = found.unionByName(materialize(best(pairs)))
        found = top_n_per_group(found.drop("rank_no"), ["i"], order, n)
    return found.select("meal_id", "rank_no", "similar_meal_id", "similarity", "common_users",
                        F.col("i").alias("meal_index"), F.col("j").alias("similar_meal_index"))


def _neighbour_lists(neighbours: DataFrame) -> DataFrame:
    return neighbours.groupBy("meal_index").agg(
        F.collect_list(F.struct("similar_meal_index", "similar_meal_id", "similarity")).alias("_near"))


def itemcf_scores(train: DataFrame, neighbours: DataFrame, only: DataFrame | None = None,
                  most_asked: int = MOST_ASKED) -> DataFrame:
    """Score every (user, meal) reachable from the neighbour lists of the user's rated meals.

    score(u, j) = sum r(u,i)·sim(i,j) / sum sim(i,j) over rated i with j on i's list;
    evidence_count = number of such i. Pairs with a non-positive similarity sum and pairs
    rated in training are dropped. ``train`` has (user_id, user_index, meal_id, meal_index, rating);
    ``neighbours`` has (meal_index, similar_meal_index, similar_meal_id, similarity). With ``only``, which has
    the ids and indices of pairs, the scores of other pairs are left out.

    Users are dealt into parts. A list travels whole, once to each part that has rated its meal, and is
    unfolded there, where all candidates of those users are. So they are never shuffled, and neither sums
    over them nor ranking them by ``user_part`` and ``user_index`` needs a second exchange.
    """
    if only is not None:
        return _asked_scores(train, neighbours, only, most_asked)
    parts = max(1, math.ceil(train.count() / USER_ROWS))
    rated = train.groupBy(F.pmod(F.xxhash64("user_index"), F.lit(parts)).cast("int").alias("user_part"),
                          "meal_index", "meal_id").agg(
        F.collect_list(F.struct("user_index", "user_id", F.col("rating").cast("double").alias("r"))).alias("raters"))
    # Plain arrays take less room than an array of structs.
    near = [F.col("_near").getField(c).alias(c) for c in ("similar_meal_index", "similar_meal_id", "similarity")]
    sent = rated.join(_neighbour_lists(neighbours), "meal_index", "left").select(
        "user_part", "meal_index", "meal_id", "raters", *near).repartitionById(parts, "user_part")
    itself = F.array(F.struct(F.col("meal_index").alias("m"), F.col("meal_id").alias("id"),
                              F.lit(None).cast("double").alias("s")))
    others = F.zip_with(F.arrays_zip("similar_meal_index", "similar_meal_id"), "similarity", lambda x, s: F.struct(
        x["similar_meal_index"].alias("m"), x["similar_meal_id"].alias("id"), s.alias("s")))
    reached = (sent.select("user_part", "raters", F.concat(itself, F.coalesce(others, F.array())).alias("entries"))
               .select("user_part", "entries", F.explode("raters").alias("u"))
               .select("user_part", "u", F.explode("entries").alias("e"))
               .select("user_part", "u.*", F.col("e.m").alias("meal_index"), F.col("e.id").alias("meal_id"),
                       F.col("e.s").alias("s")))
    sums = reached.groupBy("user_part", "user_index", "user_id", "meal_index", "meal_id").agg(
        F.sum(F.col("r") * F.col("s")).alias("_num"), F.sum("s").alias("_den"), F.count("s").alias("evidence_count"),
        F.count(F.when(F.col("s").isNull(), 1)).alias("_rated"))
    return sums.filter((F.col("_den") > 0) & (F.col("_rated") == 0)).select(
        "user_id", "meal_id", (F.col("_num") / F.col("_den")).alias("predicted_score"), "evidence_count", "user_index",
        "meal_index", "user_part")


def _asked_scores(train: DataFrame, neighbours: DataFrame, only: DataFrame, most_asked: int) -> DataFrame:
    """``itemcf_scores`` of the pairs in ``only``.

    The meals asked for travel with each rating of the user to the rated meal's list, and only entries that
    are among them leave it. For users with more than ``most_asked`` such meals the lists travel instead.
    """
    pair = ["user_id", "meal_id", "user_index", "meal_index"]
    marks = train.select("user_index", "meal_index", F.lit(False).alias("_asked")).unionByName(
        only.select("user_index", "meal_index", F.lit(True).alias("_asked")))
    of = {asked: F.collect_set(F.when(F.col("_asked") == asked, F.col("meal_index"))) for asked in (True, False)}
    wanted = materialize(marks.groupBy("user_index").agg(F.array_except(of[True], of[False]).alias("_wanted"))
                         .filter(F.size("_wanted") > 0))
    few, many = wanted.filter(F.size("_wanted") <= most_asked), wanted.filter(F.size("_wanted") > most_asked)
    found = F.filter("_near", lambda x: F.array_contains("_wanted", x["similar_meal_index"]))
    sums = (train.select("user_index", "meal_index", F.col("rating").cast("double").alias("r")).join(few, "user_index")
            .join(_neighbour_lists(neighbours), "meal_index")
            .select("user_index", "r", F.explode(found).alias("e"))
            .groupBy("user_index", F.col("e.similar_meal_index").alias("meal_index"))
            .agg(F.sum(F.col("r") * F.col("e.similarity")).alias("_num"), F.sum("e.similarity").alias("_den"),
                 F.count("e.similarity").alias("evidence_count")).filter("_den > 0"))
    asked = only.select(*pair).distinct()
    scores = asked.join(sums, ["user_index", "meal_index"]).select(
        "user_id", "meal_id", (F.col("_num") / F.col("_den")).alias("predicted_score"), "evidence_count", "user_index",
        "meal_index")
    if many.isEmpty():
        return scores
    every = itemcf_scores(train.join(many, "user_index", "left_semi"), neighbours)
    return scores.unionByName(every.drop("user_part").join(asked, pair, "left_semi"))


def itemcf_recommendations(scores: DataFrame, n: int = TOP_RECOMMEND) -> DataFrame:
    """Top ``n`` per user: score (9 decimals) desc, evidence_count desc, meal_id asc."""
    order = [F.round("predicted_score", RANK_DECIMALS).desc(), F.col("evidence_count").desc(),
             F.col("meal_id").asc()]
    return top_n_per_group(scores, ["user_part", "user_index"], order, n)


def itemcf_top_meals(train: DataFrame, neighbours: DataFrame, n: int = TOP_RECOMMEND,
                     round_rows: int = ROUND_ROWS) -> DataFrame:
    """``itemcf_recommendations`` of the ``itemcf_scores`` of all users.

    Users with about ``round_rows`` training rows are looked at at a time, and only their ``n`` best meals stay
    on disk. ``neighbours`` should be stored, as each round reads them.
    """
    rounds = max(1, math.ceil(train.count() / round_rows))
    if rounds == 1:
        return itemcf_recommendations(itemcf_scores(train, neighbours), n)
    found = []
    for at in range(rounds):
        free_unused(train.sparkSession)
        # Another seed than that of the parts, into which these users are dealt again.
        own = train.filter(F.pmod(F.xxhash64(F.lit("round"), "user_index"), F.lit(rounds)) == at)
        found.append(materialize(itemcf_recommendations(itemcf_scores(own, neighbours), n)))
    free_unused(train.sparkSession)
    return reduce(DataFrame.unionByName, found)


def itemcf_metrics(test: DataFrame, scores: DataFrame, top_similar_n: int = TOP_SIMILAR,
                   min_common: int = MIN_COMMON_USERS) -> DataFrame:
    """One metrics row: coverage, RMSE and MAE of all scores on the held-out pairs."""
    joined = test.select("user_id", "meal_id", "rating").join(
        scores.select("user_id", "meal_id", "predicted_score"), ["user_id", "meal_id"], "left")
    err = F.col("rating") - F.col("predicted_score")
    return joined.agg(
        F.lit("itemcf").alias("model_type"),
        F.lit(top_similar_n).cast("int").alias("top_similar_n"),
        F.lit(min_common).cast("int").alias("min_common_users"),
        F.count(F.lit(1)).alias("test_rows"),
        F.count("predicted_score").alias("prediction_rows"),
        F.try_divide(F.count("predicted_score").cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("prediction_coverage"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
