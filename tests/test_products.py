"""Top products with bounds, and users folded into saved factors, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from platewise.plans import models, serving


def _frame(spark, name, vectors):
    rows = [(f"{name}{i:03d}", v.tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"{name} string, features array<double>")


def test_fresh_recommendations(spark, small_root):
    """Each list against the user's own reviews, solved and ranked one by one."""
    read = lambda name: spark.read.parquet(f"{small_root}/{name}.parquet")
    factors = {r["meal_id"]: np.array(r["features"], dtype=np.float64) for r in read("item_factors").collect()
               if r["features"] and np.isfinite(r["features"]).all() and any(r["features"])}
    reviews = {}
    for r in serving.migrated_reviews(spark, small_root).collect():
        reviews.setdefault(r["user_id"], {})[r["meal_id"]] = r["rating"]
    found = {}
    for r in serving.fresh_user_recommendations(spark, small_root).orderBy("user_id", "rank_no").collect():
        found.setdefault(r["user_id"], []).append((r["meal_id"], r["predicted_rating"]))
    expected = {}
    for user, rated in reviews.items():
        used = [(factors[m], r) for m, r in rated.items() if m in factors and r is not None and 1 <= r <= 5]
        if used:
            v, r = np.array([f for f, _ in used]), np.array([r for _, r in used])
            x = np.zeros(10)
            for _ in range(3000):  # plain coordinate descent
                for i in range(10):
                    x[i] = max(0.0, v[:, i] @ (r - v @ x + v[:, i] * x[i]) / (v[:, i] @ v[:, i] + 0.1 * len(r)))
            scores = sorted((-round(float(x @ f), 9), m) for m, f in factors.items() if m not in rated)[:10]
            expected[user] = [(m, -s) for s, m in scores]
    assert found.keys() == expected.keys() and len(found) > 10
    for user, rows in expected.items():
        assert [m for m, _ in found[user]] == [m for m, _ in rows]
        assert np.allclose([p for _, p in found[user]], [p for _, p in rows], atol=1e-7)


def test_refresh_replaces_all_results(spark, small_root):
    from platewise.sources.releases import contents, published
    counts = {r["table_name"]: r["row_count"] for r in serving.offline_results_refresh(spark, small_root).collect()}
    again = {r["table_name"]: r["row_count"] for r in serving.offline_results_refresh(spark, small_root).collect()}
    assert counts == again and len(counts) == 9 and min(counts.values()) > 0
    store = models.results_store(spark, small_root)
    assert counts.keys() <= contents(spark, store).keys()
    assert published(spark, store, "rating_summary").count() == 1
    for name in ("als_user_recommendations", "itemcf_meal_similarities"):
        assert getattr(models, "saved_als_recommendations" if "als" in name else "saved_itemcf_similarities")(
            spark, small_root).count() == counts[name]
