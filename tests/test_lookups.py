"""Published tables: replaced at once, found by later sessions, and read by key without a full scan."""

from __future__ import annotations

import pytest

from platewise.plans import models, serving
from platewise.session import scratch_path
from platewise.sources import releases
from platewise.sources.releases import contents, publish, published, rows_of_keys
from tests.oracle import assert_same, duck


def rows(df):
    """Rows in a fixed order; NaN equals itself."""
    same = lambda v: "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(map(same, r)) for r in df.collect()), key=repr)


def scanned(df) -> int:
    """Rows that left the scan of the query's table."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def lists(spark):
    table = spark.range(40_000).selectExpr("concat('U', id % 8000) AS user_id", "CAST(id DIV 8000 AS INT) AS rank_no")
    folder = scratch_path(spark, "lists")
    publish(spark, folder, {"lists": (table, ["user_id"])}, buckets=8)
    return folder


def test_few_keys_open_only_their_buckets(spark, lists):
    table = published(spark, lists, "lists")
    keys = spark.createDataFrame([("U77",), ("U77",), (None,)], "user_id string")
    # Spark names the pruned buckets in the plan only if it keeps the bucketing in the scan.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        found = rows_of_keys(table, keys, "user_id")
        assert "SelectedBucketsCount: 1 out of 8" in found._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert rows(found) == [("U77", n) for n in range(5)]
    assert 5 <= scanned(rows_of_keys(table, keys, "user_id")) < 10_000


def test_bloom_filters_skip_row_groups(spark, lists):
    """A key within the range of a file's keys, but not among them, reads nothing."""
    folder = f"{lists}/{contents(spark, lists)['lists']['path']}"
    read = lambda bloom: (spark.read.option("parquet.filter.dictionary.enabled", "false")
                          .option("parquet.filter.columnindex.enabled", "false")
                          .option("parquet.filter.bloom.enabled", bloom).parquet(folder).filter("user_id = 'U5000x'"))
    assert scanned(read("false")) > 0
    assert scanned(read("true")) == 0


def test_many_keys_are_joined_without_moving_the_table(spark, lists):
    table = published(spark, lists, "lists")
    keys = spark.range(3000).selectExpr("concat('U', id) AS user_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_of_keys(table, keys, "user_id")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 15_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    table_side = plan[:plan.index("FileScan")].split("\n")
    assert "Bucketed: true" in plan and not any("Exchange" in line for line in table_side)


def test_no_keys_and_no_rows(spark, lists):
    table = published(spark, lists, "lists")
    assert rows_of_keys(table, spark.createDataFrame([], "user_id string"), "user_id").count() == 0
    empty = publish(spark, scratch_path(spark, "none"), {"none": (table.limit(0), ["user_id"])})["none"]
    assert empty.count() == 0 and empty.columns == table.columns
    assert published(spark, scratch_path(spark, "nothing"), "lists") is None


def test_unfinished_release_changes_nothing(spark, lists):
    before = rows(published(spark, lists, "lists"))
    bad = spark.range(3).selectExpr("CAST(id AS STRING) AS user_id", "raise_error('made to fail') AS rank_no")
    good = spark.range(1).selectExpr("'new' AS user_id", "1 AS rank_no")
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, lists, {"lists": (good, ["user_id"]), "other": (bad, ["user_id"])})
    assert rows(published(spark, lists, "lists")) == before and list(contents(spark, lists)) == ["lists"]


def test_serving_tables_init(spark, odd_root):
    counts = rows(serving.serving_tables_init(spark, odd_root))
    store = serving.serving_store(spark, odd_root)
    opened = {name: published(spark, store, name) for name in serving.SERVING_KEYS}
    first = {name: rows(table) for name, table in opened.items()}
    assert counts == sorted((name, len(r)) for name, r in first.items())
    con = duck(odd_root)
    assert_same(opened["meals"], con, serving.MEAL_CATALOG_SEED_SQL)
    assert_same(opened["meal_reviews"].drop("id"), con, serving.REVIEW_TABLE_SEED_SQL)
    assert_same(opened["order_history"].drop("id"), con, serving.ORDER_HISTORY_SEED_SQL)
    for name in ("meal_reviews", "order_history"):
        assert opened[name].select("id").distinct().count() == len(first[name])
    # A second run and a migration replace the tables; who opened them before reads on.
    assert rows(serving.serving_tables_init(spark, odd_root)) == counts
    serving.meal_reviews_migration(spark, odd_root)
    assert {name: rows(table) for name, table in opened.items()} == first
    assert rows(published(spark, store, "meal_reviews").select("id")) != rows(opened["meal_reviews"].select("id"))
    assert rows(published(spark, store, "meals")) == first["meals"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_review_page_lookup(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    assert_same(serving.review_page_lookup(spark, root), duck(root), serving.REVIEW_PAGE_LOOKUP_SQL)


def test_stored_list_lookup(spark, small_root, monkeypatch):
    saved = {("user", "als"): models.saved_als_recommendations, ("user", "itemcf"): models.saved_itemcf_recommendations,
             ("meal", "als"): models.saved_als_similarities, ("meal", "itemcf"): models.saved_itemcf_similarities}
    stored = {key: read(spark, small_root).collect() for key, read in saved.items()}
    monkeypatch.setattr(models, "ModelInputs", None)  # nothing may be fitted or scored again
    got = rows(serving.stored_list_lookup(spark, small_root))
    forms = [r.asDict() for r in serving.load(spark, small_root, "review_forms").collect()]
    wanted = {"user": {f["user_id"] for f in forms}, "meal": {(f["meal_id"] or "").strip() for f in forms}}
    names = {"als": ("predicted_rating", "similarity"), "itemcf": ("predicted_score", "similarity")}
    want = []
    for (kind, model), table in stored.items():
        entry, score = ("meal_id", names[model][0]) if kind == "user" else ("similar_meal_id", names[model][1])
        want += [(kind, r[f"{kind}_id"], model, r["rank_no"], r[entry], r[score]) for r in table
                 if r[f"{kind}_id"] in wanted[kind] and r["rank_no"] <= 10]
    assert got == sorted(want, key=repr) and {r[:3:2] for r in got} == set(saved)


def test_each_published_table_is_cleaned_up_after(spark, tmp_path, monkeypatch):
    """What is left of making one table does not lie on disk beside the next."""
    freed = []
    monkeypatch.setattr(releases, "free_unused", freed.append)
    rows = spark.range(3)
    releases.publish(spark, str(tmp_path), {"one": (rows, ["id"]), "two": (rows, ["id"])}, buckets=1)
    assert len(freed) == 2
