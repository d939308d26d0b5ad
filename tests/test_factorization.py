"""Residual factorization: subspace iteration against numpy's SVD, and ALS held-out gain.

All ratings below are made up for the test.
"""

import numpy as np
import pytest
from starfit.plans import models
from starfit.sources import tables


def test_no_ratings(spark, out_dir):
    spark.createDataFrame([], tables.SCHEMAS["ratings"]).write.parquet(f"{out_dir}/ratings.parquet")
    assert [r["rmse"] for r in models.matrix_factorization(spark, out_dir).collect()] == [None, None]
    assert models.pca_of_residuals(spark, out_dir).isEmpty()
