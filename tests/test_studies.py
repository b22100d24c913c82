"""Studies over many fits: folds keep volunteers apart, and full fits agree with the single model's job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fallwatch.functions import classification as cls
from fallwatch.operators import evaluation as ev
from fallwatch.plans import models


@pytest.fixture(scope="module")
def test_f2(spark, sf_mid):
    scored = models.predict_scores(spark, sf_mid).withColumn("run", F.lit(0))
    return ev.confusion_counts(scored, ["run"]).select(cls.f_beta(2)).first()[0]
