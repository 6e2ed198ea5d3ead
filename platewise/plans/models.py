"""Recommender jobs: mean baselines, item-based CF, ALS tuning, recommendations, neighbours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import als as als_op
from platewise.operators import evaluation as ev
from platewise.operators import itemcf as cf
from platewise.operators.cosine import cosine_top_k
from platewise.operators.features import split_ratings, training_triples
from platewise.plans.common import load, output_dir, prepared
from platewise.session import free_unused, kept_path, last_version, materialize, new_version
from platewise.sources.files import write_csv, write_parquet
from platewise.sources.models import input_fingerprint, load_model, save_model
from platewise.sources.releases import publish, published
from platewise.sources.tables import table_path

# Prepared ratings in SQL: latest row per pair over all rows, null users then null meals
# dropped, frequency-ordered dense indices.
PREPARED_SQL = """
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, meal_id ORDER BY review_time DESC NULLS LAST,
      rating DESC NULLS LAST, review_date DESC NULLS LAST, review DESC NULLS LAST,
      review_length DESC NULLS LAST) AS rn
    FROM meal_ratings) WHERE rn = 1
), u AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_index
  FROM l WHERE user_id IS NOT NULL GROUP BY user_id
), m AS (
  SELECT meal_id, CAST(row_number() OVER (ORDER BY count(*) DESC, meal_id) - 1 AS INTEGER) AS meal_index
  FROM l WHERE user_id IS NOT NULL AND meal_id IS NOT NULL GROUP BY meal_id
)
SELECT l.user_id, l.meal_id, rating, review_time, review_date, review, review_length, user_index, meal_index
FROM l JOIN u ON l.user_id = u.user_id JOIN m ON l.meal_id = m.meal_id
"""

_SPLIT_SQL = f"""
WITH p AS ({PREPARED_SQL}),
s AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('2026|' || user_id || '|' || meal_id), 1, 8))::BIGINT % 100 < 80
    THEN 'train' ELSE 'test' END AS split
  FROM p WHERE rating IS NOT NULL AND NOT isnan(rating)
)
"""

TRAIN_TEST_SPLIT_SQL = _SPLIT_SQL + "SELECT user_id, meal_id, rating, split FROM s"

ID_INDEX_MAPS_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT DISTINCT 'user' AS kind, user_index AS idx, user_id AS id FROM p
UNION ALL SELECT DISTINCT 'meal', meal_index, meal_id FROM p
"""

TRAINING_TRIPLES_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT user_index, meal_index, CAST(rating AS FLOAT) AS rating FROM p
WHERE rating IS NOT NULL AND NOT isnan(rating)
"""

STAGE_AUDIT_COUNTS_SQL = f"""
WITH p AS ({PREPARED_SQL}), s AS ({TRAIN_TEST_SPLIT_SQL}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, meal_id ORDER BY review_time DESC NULLS LAST,
      rating DESC NULLS LAST, review_date DESC NULLS LAST, review DESC NULLS LAST, review_length DESC NULLS LAST) AS rn
      FROM meal_ratings) WHERE rn = 1)
SELECT 'raw' AS stage, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
  count(DISTINCT meal_id) AS meal_count FROM meal_ratings
UNION ALL SELECT 'latest', count(*), count(DISTINCT user_id), count(DISTINCT meal_id) FROM l
UNION ALL SELECT 'prepared', count(*), count(DISTINCT user_id), count(DISTINCT meal_id) FROM p
UNION ALL SELECT 'train', count(*), count(DISTINCT user_id), count(DISTINCT meal_id) FROM s WHERE split = 'train'
UNION ALL SELECT 'test', count(*), count(DISTINCT user_id), count(DISTINCT meal_id) FROM s WHERE split = 'test'
"""

ALS_KNOWN_TEST_ROWS_SQL = _SPLIT_SQL + """
SELECT user_id, meal_id, rating FROM s t WHERE split = 'test'
  AND user_id IN (SELECT user_id FROM s WHERE split = 'train')
  AND meal_id IN (SELECT meal_id FROM s WHERE split = 'train')
"""

_BASELINE_SQL = _SPLIT_SQL + """
, tr AS (SELECT * FROM s WHERE split = 'train'), te AS (SELECT * FROM s WHERE split = 'test'),
g AS (SELECT avg(rating) AS gm FROM tr),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
mm AS (SELECT meal_id, avg(rating) AS m FROM tr GROUP BY meal_id),
global_pred AS (SELECT te.user_id, te.meal_id, te.rating, g.gm AS prediction FROM te, g),
user_pred AS (SELECT te.user_id, te.meal_id, te.rating, coalesce(um.m, g.gm) AS prediction
  FROM te LEFT JOIN um ON te.user_id = um.user_id, g),
item_pred AS (SELECT te.user_id, te.meal_id, te.rating, coalesce(mm.m, g.gm) AS prediction
  FROM te LEFT JOIN mm ON te.meal_id = mm.meal_id, g)
"""

GLOBAL_MEAN_BASELINE_SQL = _BASELINE_SQL + "SELECT * FROM global_pred"
USER_MEAN_BASELINE_SQL = _BASELINE_SQL + "SELECT * FROM user_pred"
ITEM_MEAN_BASELINE_SQL = _BASELINE_SQL + "SELECT * FROM item_pred"


def _metrics_sql(name: str, table: str) -> str:
    return (f"SELECT '{name}' AS model_type, count(*) AS test_rows, count(prediction) AS prediction_rows, "
            f"count(prediction) / nullif(count(*), 0) AS prediction_coverage, "
            f"sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM {table}")


BASELINE_METRICS_SQL = _BASELINE_SQL + " UNION ALL ".join([
    _metrics_sql("baseline_global_mean", "global_pred"),
    _metrics_sql("baseline_user_mean", "user_pred"),
    _metrics_sql("baseline_item_mean", "item_pred"),
])

_ITEMCF_SQL = _SPLIT_SQL + """
, tr AS (SELECT user_id, meal_id, rating FROM s WHERE split = 'train'),
te AS (SELECT user_id, meal_id, rating FROM s WHERE split = 'test'),
pairs AS (
  SELECT a.meal_id AS meal_id, b.meal_id AS other_meal_id, count(*) AS common_users,
    sum(a.rating * b.rating) AS rating_dot
  FROM tr a JOIN tr b ON a.user_id = b.user_id AND a.meal_id <> b.meal_id GROUP BY 1, 2
),
norms AS (SELECT meal_id, count(*) AS rating_count, sqrt(sum(rating * rating)) AS norm FROM tr GROUP BY 1),
sims AS (
  SELECT p.meal_id, p.other_meal_id AS similar_meal_id, p.rating_dot / (a.norm * b.norm) AS similarity,
    p.common_users
  FROM pairs p JOIN norms a ON a.meal_id = p.meal_id JOIN norms b ON b.meal_id = p.other_meal_id
  WHERE p.common_users >= 2 AND a.norm > 0 AND b.norm > 0
),
nb AS (
  SELECT * FROM (
    SELECT meal_id, CAST(row_number() OVER (PARTITION BY meal_id ORDER BY round(similarity, 9) DESC,
      common_users DESC, similar_meal_id) AS INTEGER) AS rank_no, similar_meal_id, similarity, common_users
    FROM sims) WHERE rank_no <= 30
),
sc AS (
  SELECT t.user_id, nb.similar_meal_id AS meal_id, sum(t.rating * nb.similarity) / sum(nb.similarity)
    AS predicted_score, count(*) AS evidence_count
  FROM tr t JOIN nb ON t.meal_id = nb.meal_id
  GROUP BY 1, 2 HAVING sum(nb.similarity) > 0
),
scores AS (
  SELECT sc.* FROM sc WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = sc.user_id AND tr.meal_id = sc.meal_id)
),
recs AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(predicted_score, 9) DESC,
      evidence_count DESC, meal_id) AS INTEGER) AS rank_no, meal_id, predicted_score, evidence_count
    FROM scores) WHERE rank_no <= 10
)
"""

ITEM_PAIR_CO_RATINGS_SQL = _ITEMCF_SQL + "SELECT * FROM pairs"
ITEM_RATING_NORMS_SQL = _ITEMCF_SQL + "SELECT * FROM norms"
ITEMCF_MEAL_SIMILARITIES_SQL = _ITEMCF_SQL + "SELECT * FROM nb"
ITEMCF_SCORES_SQL = _ITEMCF_SQL + "SELECT * FROM scores"
ITEMCF_USER_RECOMMENDATIONS_SQL = _ITEMCF_SQL + "SELECT * FROM recs"
ITEMCF_METRICS_SQL = _ITEMCF_SQL + """
, j AS (SELECT te.rating, scores.predicted_score FROM te LEFT JOIN scores
        ON te.user_id = scores.user_id AND te.meal_id = scores.meal_id)
SELECT 'itemcf' AS model_type, 30 AS top_similar_n, 2 AS min_common_users, count(*) AS test_rows,
  count(predicted_score) AS prediction_rows, count(predicted_score) / nullif(count(*), 0) AS prediction_coverage,
  sqrt(avg((rating - predicted_score) ^ 2)) AS rmse, avg(abs(rating - predicted_score)) AS mae FROM j
"""

RECOMMENDATION_LIST_QUALITY_SQL = _ITEMCF_SQL + """
, us AS (SELECT DISTINCT user_id FROM te WHERE user_id IN (SELECT user_id FROM tr)),
held AS (SELECT * FROM te WHERE user_id IN (SELECT user_id FROM us)),
pop AS (SELECT meal_id, count(*) AS n FROM tr GROUP BY meal_id),
lists AS (
  SELECT 'itemcf' AS model, user_id, meal_id FROM recs WHERE user_id IN (SELECT user_id FROM us)
  UNION ALL SELECT 'popular', user_id, meal_id FROM (
    SELECT us.user_id, pop.meal_id, row_number() OVER (PARTITION BY us.user_id ORDER BY n DESC, pop.meal_id) AS r
    FROM us, pop WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = us.user_id AND tr.meal_id = pop.meal_id))
  WHERE r <= 10
)
SELECT model, (SELECT count(*) FROM us) AS user_count, count(*) AS listed_count, (SELECT count(*) FROM held) AS test_rows,
  count(h.meal_id) AS hit_count, count(h.meal_id) / count(*) AS precision,
  count(h.meal_id) / (SELECT count(*) FROM held) AS recall,
  count(DISTINCT h.user_id) / (SELECT count(*) FROM us) AS hit_rate,
  count(DISTINCT l.meal_id) / (SELECT count(*) FROM pop) AS meal_coverage
FROM lists l LEFT JOIN held h ON h.user_id = l.user_id AND h.meal_id = l.meal_id GROUP BY model
"""

FACTOR_COSINE_NEIGHBOURS_SQL = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS n,
    sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))
), ok AS (SELECT * FROM v WHERE norm > 0),
p AS (
  SELECT a.vec_id, b.vec_id AS other_id, list_dot_product(a.e, b.e) / (a.norm * b.norm) AS similarity
  FROM ok a JOIN ok b ON a.vec_id <> b.vec_id AND a.n = b.n
)
SELECT * FROM (
  SELECT vec_id, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, other_id)
    AS INTEGER) AS rank_no, other_id, similarity FROM p) WHERE rank_no <= 10
"""


class ModelInputs:
    """The prepared ratings of one table folder and the views every model job shares."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.prepared = materialize(prepared(spark, root))
        tagged = split_ratings(self.prepared)
        self.train = tagged.filter(F.col("split") == "train").drop("split")
        self.test = tagged.filter(F.col("split") == "test").drop("split")
        self.meal_ids = materialize(self.prepared.select("meal_index", "meal_id").distinct())
        self.user_ids = self.prepared.select("user_index", "user_id").distinct()
        free_unused(spark)


def _itemcf_neighbours(inputs: ModelInputs) -> DataFrame:
    return materialize(cf.itemcf_similarities(inputs.train, inputs.meal_ids))


def item_pair_co_ratings(spark: SparkSession, root: str) -> DataFrame:
    inputs = ModelInputs(spark, root)
    pairs = cf.co_ratings(inputs.train)
    ids_i = inputs.meal_ids.select(F.col("meal_index").alias("i"), "meal_id")
    ids_j = inputs.meal_ids.select(F.col("meal_index").alias("j"), F.col("meal_id").alias("other_meal_id"))
    return pairs.join(ids_i, "i").join(ids_j, "j").select("meal_id", "other_meal_id", "common_users", "rating_dot")


def item_rating_norms(spark: SparkSession, root: str) -> DataFrame:
    inputs = ModelInputs(spark, root)
    return cf.item_norms(inputs.train).join(inputs.meal_ids, "meal_index").select("meal_id", "rating_count", "norm")


def _ratings_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where ``name``, derived from the rating export under ``root`` as it is now, is kept for later sessions."""
    return kept_path(spark, f"{input_fingerprint(spark, table_path(root, 'meal_ratings'))}/{name}")


def results_store(spark: SparkSession, root: str) -> str:
    """Folder of the published results that belong to the rating export under ``root`` as it is now."""
    return _ratings_folder(spark, root, "results")


def _save(rows: DataFrame, root: str, name: str, key: str) -> DataFrame:
    """Publish ``rows`` as the result ``name``, to be read by ``key``."""
    return publish(rows.sparkSession, results_store(rows.sparkSession, root), {name: (rows, [key])})[name]


def _saved(spark: SparkSession, root: str, name: str, job: Callable[[], DataFrame], since: str = "") -> DataFrame:
    """The published result ``name``; ``job`` publishes it if there is none, or none newer than ``since``."""
    folder = results_store(spark, root)
    rows = published(spark, folder, name, since)
    if rows is None:
        job()
        rows = published(spark, folder, name, since)
    return rows


def itemcf_meal_similarities(spark: SparkSession, root: str) -> DataFrame:
    """Top-30 item-based neighbours per meal, saved for the policy jobs."""
    inputs = ModelInputs(spark, root)
    rows = cf.itemcf_similarities(inputs.train, inputs.meal_ids)
    return _save(rows, root, "itemcf_meal_similarities", "meal_id").select(
        "meal_id", "rank_no", "similar_meal_id", "similarity", "common_users")


def saved_itemcf_similarities(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, root, "itemcf_meal_similarities", lambda: itemcf_meal_similarities(spark, root))


def _itemcf_scores(inputs: ModelInputs) -> DataFrame:
    return cf.itemcf_scores(inputs.train, _itemcf_neighbours(inputs))


def itemcf_scores(spark: SparkSession, root: str) -> DataFrame:
    return _itemcf_scores(ModelInputs(spark, root)).select("user_id", "meal_id", "predicted_score", "evidence_count")


def named_recommendations(train: DataFrame, neighbours: DataFrame) -> DataFrame:
    return cf.itemcf_top_meals(train, neighbours).select(
        "user_id", "rank_no", "meal_id", "predicted_score", "evidence_count", "user_index", "meal_index")


def itemcf_user_recommendation_table(inputs: ModelInputs) -> DataFrame:
    return named_recommendations(inputs.train, _itemcf_neighbours(inputs))


def itemcf_user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Item-based top 10 per user, saved for the policy jobs."""
    rows = itemcf_user_recommendation_table(ModelInputs(spark, root))
    return _save(rows, root, "itemcf_user_recommendations", "user_id").select(
        "user_id", "rank_no", "meal_id", "predicted_score", "evidence_count")


def saved_itemcf_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, root, "itemcf_user_recommendations", lambda: itemcf_user_recommendations(spark, root))


def held_out_scores(inputs: ModelInputs, neighbours: DataFrame | None = None) -> DataFrame:
    """The item-based scores of the test pairs, which are all that the metrics look at."""
    return cf.itemcf_scores(inputs.train, neighbours or _itemcf_neighbours(inputs), inputs.test)


def itemcf_metric_row(inputs: ModelInputs) -> DataFrame:
    return cf.itemcf_metrics(inputs.test, held_out_scores(inputs))


def itemcf_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Holdout metrics of the item-based scores, written as a header CSV.

    The one-row result is stored first, so returning it does not score again.
    """
    row = materialize(itemcf_metric_row(ModelInputs(spark, root)))
    folder = out or output_dir(spark, root, "itemcf_metrics")
    write_csv(row.coalesce(1), folder)
    return row


def _baselines(inputs: ModelInputs) -> dict[str, DataFrame]:
    return {
        "baseline_global_mean": ev.global_mean_baseline(inputs.train, inputs.test),
        "baseline_user_mean": ev.user_mean_baseline(inputs.train, inputs.test),
        "baseline_item_mean": ev.item_mean_baseline(inputs.train, inputs.test),
    }


def global_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _baselines(ModelInputs(spark, root))["baseline_global_mean"]


def user_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _baselines(ModelInputs(spark, root))["baseline_user_mean"]


def item_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return _baselines(ModelInputs(spark, root))["baseline_item_mean"]


def baseline_metric_rows(inputs: ModelInputs) -> DataFrame:
    parts = [ev.evaluate(df, name) for name, df in _baselines(inputs).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return baseline_metric_rows(ModelInputs(spark, root))


def als_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One ALS fit (rank 8, 10 iterations, reg 0.10) scored on the known test pairs; the model is saved."""
    inputs = ModelInputs(spark, root)
    path = new_version(_ratings_folder(spark, root, "als_fixed"))
    save_model(als_op.fit_als(training_triples(inputs.train), 8, 10, 0.10), path)
    model = load_model(path)
    return als_op.known_predictions(model, inputs.test.select("user_id", "meal_id", "user_index", "meal_index",
                                                              "rating")) \
        .select("user_id", "meal_id", "rating", "prediction")


class TunedModel:
    """The ALS model chosen on the holdout, with its metrics; kept for later sessions."""

    def __init__(self, spark: SparkSession, root: str, refit: bool = False):
        """Load the model saved for this input, or tune (always with ``refit``) and save it."""
        self.inputs = ModelInputs(spark, root)
        versions = _ratings_folder(spark, root, "als")
        # The metrics are written last, so a version that has them is whole.
        self.folder = None if refit else last_version(spark, versions, "metrics/_SUCCESS")
        if self.folder is None:
            self.folder = new_version(versions)
            test = self.inputs.test.select("user_index", "meal_index", "rating")
            model, als_rows, _ = als_op.tune_als(training_triples(self.inputs.train), test)
            metrics = als_rows.unionByName(baseline_metric_rows(self.inputs), allowMissingColumns=True)
            save_model(model, f"{self.folder}/model")
            metrics.coalesce(1).write.parquet(f"{self.folder}/metrics")
            del model
            free_unused(spark)
        self.model = load_model(f"{self.folder}/model")
        self.metrics = spark.read.parquet(f"{self.folder}/metrics")


def als_model_tuning(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grid-searched ALS candidates and the three baselines; saves the best model."""
    tuned = TunedModel(spark, root, refit=True)
    cols = ["model_type", "als_rank", "max_iter", "reg_param", "rmse", "test_rows", "prediction_rows",
            "prediction_coverage"]
    metrics = tuned.metrics.select(*cols)
    write_csv(metrics.coalesce(1), out or output_dir(spark, root, "als_metrics"))
    return metrics


def _saved_by_model(spark: SparkSession, root: str, name: str, job: Callable[[], DataFrame]) -> DataFrame:
    """The published list ``name`` of the current tuned model; ``job`` makes it if there is none.

    Names of versions begin with their time, so a list older than the newest model is not of that model.
    """
    model = last_version(spark, _ratings_folder(spark, root, "als"), "metrics/_SUCCESS")
    return _saved(spark, root, name, job, model.rsplit("/", 1)[1] if model else "")


def als_user_recommendation_table(tuned: TunedModel) -> DataFrame:
    inputs = tuned.inputs
    rated_pairs = inputs.prepared.select("user_index", "meal_index")
    return als_op.als_top_meals(tuned.model, rated_pairs, inputs.user_ids, inputs.meal_ids, 50, 10)


def als_user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 unrated meals per user from the tuned model, saved for the policy jobs."""
    tuned = TunedModel(spark, root)
    return _save(als_user_recommendation_table(tuned), root, "als_user_recommendations", "user_id")


def saved_als_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _saved_by_model(spark, root, "als_user_recommendations", lambda: als_user_recommendations(spark, root))


def als_meal_similarity_table(tuned: TunedModel) -> DataFrame:
    named = als_op.item_factors(tuned.model).join(tuned.inputs.meal_ids, "meal_index")
    top = cosine_top_k(named, "meal_index", "features", tie_col="meal_id", k=10)
    return (top.join(tuned.inputs.meal_ids.withColumnRenamed("meal_index", "key"), "key")
            .select("meal_id", "rank_no", F.col("other_tie").alias("similar_meal_id"), "similarity",
                    F.col("key").alias("meal_index"), F.col("other_key").alias("similar_meal_index")))


def als_meal_similarities(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest meals per meal by cosine of the tuned model's factors, saved for the policy jobs."""
    tuned = TunedModel(spark, root)
    return _save(als_meal_similarity_table(tuned), root, "als_meal_similarities", "meal_id")


def saved_als_similarities(spark: SparkSession, root: str) -> DataFrame:
    return _saved_by_model(spark, root, "als_meal_similarities", lambda: als_meal_similarities(spark, root))


ALS_MEAL_SIMILARITIES_EXACT_SQL = """
WITH v AS (
  SELECT meal_id, meal_index, CAST(features AS DOUBLE[]) AS e, len(features) AS n FROM item_factors
  WHERE len(features) > 0 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND len(list_filter(features, lambda x: x <> 0)) > 0
), p AS (
  SELECT a.meal_id, b.meal_id AS similar_meal_id, a.meal_index, b.meal_index AS similar_meal_index,
    list_dot_product(a.e, b.e) / sqrt(list_dot_product(a.e, a.e)) / sqrt(list_dot_product(b.e, b.e)) AS similarity
  FROM v a JOIN v b ON a.meal_id <> b.meal_id AND a.n = b.n
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY meal_id ORDER BY round(similarity, 9) DESC, similar_meal_id) AS INTEGER)
    AS rank_no FROM p) WHERE rank_no <= 10
"""


def als_meal_similarities_exact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ten nearest meals per meal of a saved factor model, written as Parquet; nothing is fitted."""
    factors = load(spark, root, "item_factors")
    top = cosine_top_k(factors, "meal_id", "features", k=10)
    index = factors.select(F.col("meal_id").alias("key"), "meal_index")
    named = top.join(index, "key").join(index.select(F.col("key").alias("other_key"),
                                                     F.col("meal_index").alias("similar_meal_index")), "other_key")
    folder = out or output_dir(spark, root, "als_meal_similarities")
    write_parquet(named.select(F.col("key").alias("meal_id"), "rank_no", F.col("other_key").alias("similar_meal_id"),
                               "similarity", "meal_index", "similar_meal_index"), folder)
    return spark.read.parquet(folder)


def recommendation_list_quality(spark: SparkSession, root: str) -> DataFrame:
    """What the item-based lists find of the held-out meals, beside lists of the most rated meals."""
    inputs = ModelInputs(spark, root)
    users = inputs.test.select("user_index").distinct()
    return ev.list_quality({"itemcf": materialize(itemcf_user_recommendation_table(inputs).select("user_index", "meal_index")),
                            "popular": materialize(ev.popular_lists(inputs.train, users))}, inputs.train, inputs.test)


def factor_cosine_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors per vector of the embeddings table, exact over all pairs."""
    top = cosine_top_k(load(spark, root, "embeddings"), "vec_id", "embedding", k=10)
    return top.select(F.col("key").alias("vec_id"), "rank_no", F.col("other_key").alias("other_id"), "similarity")


def metrics_of(tuned: TunedModel, scores: DataFrame) -> DataFrame:
    """Every model's metrics: the tuned candidates, the baselines and the item-based ``scores``."""
    stacked = tuned.metrics.unionByName(cf.itemcf_metrics(tuned.inputs.test, scores), allowMissingColumns=True)
    return stacked.select("model_type", "als_rank", "max_iter", "reg_param", "top_similar_n", "min_common_users",
                          "test_rows", "prediction_rows", "prediction_coverage", "rmse", "mae")


def model_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """ALS candidates, baselines and the item-based row in one table, by model_type."""
    tuned = TunedModel(spark, root)
    return metrics_of(tuned, held_out_scores(tuned.inputs)).orderBy("model_type", "als_rank", "max_iter", "reg_param")
