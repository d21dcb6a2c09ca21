"""Feature drift against shares counted value by value."""

import os

import pytest

from starhold.plans import comparison_jobs
from starhold.plans.cleaning_jobs import cleaned


def test_drift_equals_counting_every_value(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = cleaned(spark, base)[0].toPandas()
    lab, unl = rows[rows.source == "labelled"], rows[rows.source == "unlabelled"]
    got = {r["column_name"]: r for r in comparison_jobs.feature_drift(spark, base).collect()}
    assert len(got) == 10
    for c, r in got.items():
        if c in comparison_jobs.ORDERED_FEATURES:
            want = max(abs((lab[c] <= x).mean() - (unl[c] <= x).mean()) for x in rows[c].unique())
        else:
            want = sum(abs((lab[c] == x).mean() - (unl[c] == x).mean()) for x in rows[c].unique()) / 2
        assert (r["labelled_rows"], r["unlabelled_rows"]) == (len(lab), len(unl)) and r["distance"] == pytest.approx(want)
