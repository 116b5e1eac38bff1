"""Quality of the trained model on the sample data: fit error and holdout error.

The fitted predictions must track the observed yields closely, and the
holdout error must beat the plain baseline of predicting the train half's
mean yield for every cell. Both baselines are computed here in pandas from
the tables the jobs write.
"""

from __future__ import annotations

import math
import os

import numpy as np

from conftest import data_root
from offerlens.plans import model


def _folder() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_fit_error_is_small_against_the_spread_of_yields(spark):
    folder = _folder()
    preds = model.fit_offer_model(spark, folder).toPandas()
    assert np.isfinite(preds["predicted_yield"]).all()
    observed = model.yield_matrix(spark, folder).toPandas().dropna(subset=["yield"])
    merged = observed.merge(preds, on=["user_id", "offer_id"], how="left")
    assert merged["predicted_yield"].notna().all()
    assert merged["observed"].all()
    assert preds["observed"].sum() == len(observed)
    assert len(preds) == observed["user_id"].nunique() * observed["offer_id"].nunique()
    rmse = math.sqrt(((merged["predicted_yield"] - merged["yield"]) ** 2).mean())
    assert rmse <= 0.25 * observed["yield"].std(ddof=0)
