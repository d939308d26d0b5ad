"""The whole run from archives: restartable, and its tables read back as written."""

import datetime as dt
import io
import os
import zipfile

from starfit.plans import archives
from starfit.sources import tables


def test_save_run_without_ratings(spark, out_dir):
    for name in ("ratings", "movies"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(f"{out_dir}/data/{name}.parquet")
    counts = {r["name"]: r["rows"] for r in archives.save_run(spark, f"{out_dir}/data", f"{out_dir}/run").collect()}
    assert counts["mean"] == 1 and counts["train"] == counts["item_effects"] == 0
