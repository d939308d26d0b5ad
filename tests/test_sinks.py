"""Atomic versioned tables and restartable batch appends."""

import os


def test_append_new_ratings_twice_adds_nothing(spark, sf0001, out_dir):
    from starfit.plans import ingest
    first = ingest.append_new_ratings(spark, sf0001, store_root=out_dir)
    n = first.count()
    assert n > 0
    again = ingest.append_new_ratings(spark, sf0001, store_root=out_dir)
    assert again.count() == 0


def test_incremental_sums_rerun_is_stable(spark, sf0001, out_dir):
    from starfit.plans import ingest
    a = {r["movie_id"]: (r["n"], r["sum_rating"])
         for r in ingest.incremental_item_sums(spark, sf0001, store_root=out_dir).collect()}
    b = {r["movie_id"]: (r["n"], r["sum_rating"])
         for r in ingest.incremental_item_sums(spark, sf0001, store_root=out_dir).collect()}
    assert a == b


def test_saved_model_round_trip(spark, sf0001, out_dir):
    from starfit.operators.model import fit_baseline
    from starfit.plans import common, models
    valid = common.valid(spark, sf0001)
    model = fit_baseline(valid, 5.5)
    models.save_model(model.long_form(include_mean=True), out_dir)
    again = models.load_model(spark, out_dir)
    a = {(r["user_id"], r["movie_id"], r["rating"], r["rated_at"]): r["pred"]
         for r in model.predict(valid).collect()}
    b = {(r["user_id"], r["movie_id"], r["rating"], r["rated_at"]): r["pred"]
         for r in again.predict(valid).collect()}
    assert a == b


def test_split_tables_are_stored(spark, sf0001, out_dir):
    from starfit.plans import splits
    dv = {r["name"]: r["rows"] for r in splits.write_dev_validation(spark, sf0001, out_dir).collect()}
    tt = {r["name"]: r["rows"] for r in splits.write_train_test(spark, sf0001, out_dir).collect()}
    labelled = splits.split_three_way(spark, sf0001)
    counts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert dv["validation"] == counts.get("validation", 0)
    assert dv["dev"] == tt["train"] + tt["test"] + tt["dropped"]
    assert tt["train"] == counts.get("train", 0) and tt["test"] == counts.get("test", 0)
