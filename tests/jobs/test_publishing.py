"""Tests that result files, tables and models are published atomically as a single version."""

import pytest

from aislewise.plans import retraining
from aislewise.plans.rebuilds import ReleaseVersions
from aislewise.settings import FactorSettings, RetrainSettings
from aislewise.sources.exports import ResultFiles
from aislewise.sources.models import ReleaseStore
from aislewise.sources.shop import EVENTS_SCHEMA, REBUILD_REQUESTS_SCHEMA
from tests.support import Stop, day_to_datetime, stop, read_output_lines

SETTINGS = RetrainSettings(FactorSettings(n_factors=2, n_iterations=1))


def make_views(spark, *views):
    rows = [
        (f"{user}{product}", str(user), product, None, day_to_datetime(day))
        for user, product, day in views
    ]
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def read_published_lines(output_dir):
    patterns = (
        "recommendations",
        "frequent-patterns",
        "association-rules",
        "similars-en-*",
    )
    return [
        sorted(read_output_lines(export_dir))
        for pattern in patterns
        for export_dir in sorted(output_dir.glob(pattern))
    ]


def expected_export_lines(user, a, b):
    """Return the expected lines of the four exports for a single user who viewed products ``a`` and ``b``."""
    itemsets = [f"[{a},{b}]", f"[{a}]", f"[{b}]"]
    rules = [f"[{a}] => [{b}]", f"[{b}] => [{a}]"]
    return [
        [f"{user},"],
        [f"{itemset} :: 1" for itemset in itemsets],
        [f"{rule} :: 1.0" for rule in rules],
        [f"{a},{b}"],
    ]


def test_retrain_replaces_exports_atomically(spark, tmp_path, monkeypatch):
    retraining.retrain(
        make_views(spark, (1, "a", 0), (1, "b", 0)), str(tmp_path), SETTINGS
    )
    new_views_df = make_views(spark, (2, "x", 1), (2, "y", 1))
    releases = ReleaseStore(spark, str(tmp_path))

    def retrain_with_failure_in(*patch_target):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(*patch_target, stop)
            retraining.retrain(new_views_df, str(tmp_path), SETTINGS)

    retrain_with_failure_in(retraining, "fit")
    assert (read_published_lines(tmp_path), len(releases.commits())) == (
        expected_export_lines(1, "a", "b"),
        1,
    )

    # Once a release is committed, the next run publishes its files, even if that run also fails.
    retrain_with_failure_in(ResultFiles, "publish")
    retrain_with_failure_in(retraining, "draft_release")
    *replaced_exports, pair_lines = expected_export_lines(2, "x", "y")
    assert (read_published_lines(tmp_path), len(releases.commits())) == (
        [*replaced_exports, ["a,b"], pair_lines],
        2,
    )


def test_rebuilds_are_versioned_in_request_order_and_late_request_keeps_current_release(
    spark, tmp_path
):
    views_df = make_views(spark, (1, "a", 0), (1, "b", 2))
    releases = ReleaseVersions(spark, str(tmp_path), SETTINGS)
    releases.rebuild(
        spark.createDataFrame(
            [(9, day_to_datetime(3), 1, 0.0), (8, day_to_datetime(3), 1, 1.0)],
            REBUILD_REQUESTS_SCHEMA,
        ),
        views_df,
    )
    releases.rebuild(
        spark.createDataFrame(
            [(7, day_to_datetime(1), 1, 0.0), (8, day_to_datetime(3), 1, 1.0)],
            REBUILD_REQUESTS_SCHEMA,
        ),
        views_df,
    )

    assert {
        request.request_id: version.number
        for request, version in releases.finished().items()
    } == {8: 1, 9: 2, 7: 3}
    assert releases.newest().number == 2
    *replaced_exports, pair_lines = expected_export_lines(1, "a", "b")
    assert read_published_lines(tmp_path) == [*replaced_exports, [], [], pair_lines]
