"""Jobs with a SQL statement of their result are compared with DuckDB running it."""

from __future__ import annotations

import pytest

from flowlens.plans import detectors as de
from flowlens.plans import enrichment as en
from flowlens.plans import extraction as ex
from tests.conftest import assert_same_rows, collect_pandas

CASES = [
    (en.fan_out, en.FAN_OUT_SQL),
    (en.fan_in, en.FAN_IN_SQL),
    (en.attach_fan_features, en.ATTACH_FAN_FEATURES_SQL),
    (en.fan_ranges, en.FAN_RANGES_SQL),
    (en.truth_keys, en.TRUTH_KEYS_SQL),
    (en.label_flows, en.LABEL_FLOWS_SQL),
    (en.label_balance, en.LABEL_BALANCE_SQL),
    (en.ground_truth_scan, en.GROUND_TRUTH_SCAN_SQL),
    (en.host_degrees, en.HOST_DEGREES_SQL),
    (en.top_fan_out_sources, en.TOP_FAN_OUT_SOURCES_SQL),
    (en.windowed_fan_out, en.WINDOWED_FAN_OUT_SQL),
    (en.truth_match_report, en.TRUTH_MATCH_REPORT_SQL),
    (en.attack_summary_by_application, en.ATTACK_SUMMARY_BY_APPLICATION_SQL),
    (en.capture_attack_rates, en.CAPTURE_ATTACK_RATES_SQL),
    (en.application_traffic_summary, en.APPLICATION_TRAFFIC_SUMMARY_SQL),
    (en.duplicate_flow_report, en.DUPLICATE_FLOW_REPORT_SQL),
    (en.preview, en.PREVIEW_SQL),
    (en.sort_by_time, en.SORT_BY_TIME_SQL),
    (en.flow_consistency_check, en.FLOW_CONSISTENCY_CHECK_SQL),
    (ex.capture_scan, ex.CAPTURE_SCAN_SQL),
    (ex.capture_quality_report, ex.CAPTURE_QUALITY_REPORT_SQL),
    (de.filter_applications, de.FILTER_APPLICATIONS_SQL),
    (de.drop_small_groups, de.DROP_SMALL_GROUPS_SQL),
    (de.split_summary, de.SPLIT_SUMMARY_SQL),
    (de.single_class_fallback, de.SINGLE_CLASS_FALLBACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, duck, job, sql):
    actual = collect_pandas(job(spark, folder))
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected)
