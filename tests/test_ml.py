import pytest

from greenledger.plans import ml
from greenledger.plans.sql import reference_sql
from tests.compare import assert_same

KEYED = {
    "rolling_stats": ["resource_id", "usage_date"],
    "detect_anomalies": ["resource_id", "usage_date"],
    "anomaly_rollup": ["group_type", "group_value"],
    "resource_stats": ["resource_id"],
    "recommendations": ["affected_resource"],
    "recommendation_rollup": ["optimization_category"],
    "incident_detection": ["incident_id"],
    "green_flag": ["usage_date", "resource_id"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_detection_and_rules_match_reference_sql(spark, tables_dir, name):
    got = getattr(ml, name)(spark, tables_dir)
    assert_same(got, reference_sql(name), tables_dir, key=KEYED[name], rel=1e-7, step=0.01)
