"""Incremental merge order-independence and the early-warning model's holdout skill."""

import os
import uuid

from pyspark.sql import functions as F
from scorelake.plans import score_jobs as J
from scorelake.plans import score_sql as S
from scorelake.sources.tables import read_table
from tests.helpers import assert_same_rows, duck


def test_incremental_job_matches_sql(spark, sf01):
    assert_same_rows(J.incremental_score_merge(spark, sf01), duck(sf01), S.LATEST_SCORE_UPSERT)


def test_early_warning_beats_majority_on_holdout(spark, sf01):
    pdf = J.early_warning_model(spark, sf01).toPandas()
    gold = J.gold_rows(spark, sf01).count()
    assert (~pdf.pending).sum() == gold
    pending = pdf[pdf.pending]
    assert len(pending) == J.pending_rows(spark, sf01).count() > 0
    assert pending.actual_fail.isna().all() and pending.fail_probability.between(0, 1).all()
    hold = pdf[pdf.holdout]
    assert 0.1 < len(hold) / len(pdf) < 0.3
    actual = hold.actual_fail.astype(bool)
    acc = (hold.predicted_fail == actual).mean()
    majority = max(actual.mean(), 1 - actual.mean())
    assert acc > majority
    pos = hold[actual].fail_probability.to_numpy()
    neg = hold[~actual].fail_probability.to_numpy()
    auc = ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())
    assert auc > 0.8
