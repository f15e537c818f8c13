import pytest

from greenledger.plans import  pipeline, reports, warehouse


def test_search_paging_edges(spark, tables_dir):
    empty = reports.resource_search(spark, tables_dir, search="no-such-resource-anywhere").collect()
    assert empty == []
    first = reports.resource_search(spark, tables_dir, page=1, page_size=7).collect()
    total = first[0].total_items
    last_page = first[0].total_pages
    assert last_page == -(-total // 7)
    last = reports.resource_search(spark, tables_dir, page=last_page, page_size=7).collect()
    assert len(last) == total - 7 * (last_page - 1)
    assert reports.resource_search(spark, tables_dir, page=last_page + 1, page_size=7).collect() == []
    gw = reports.resource_search(spark, tables_dir, search="GW-SHARED", department="operations").collect()
    assert [r.resource_id for r in gw] == ["gw-shared-transit-01"]


def test_pages_filter_and_offset(spark, tables_dir):
    crit = reports.anomaly_page(spark, tables_dir, severity="cRITICAL").collect()
    assert all(r.severity == "Critical" for r in crit)
    everything = reports.anomaly_page(spark, tables_dir, limit=1000).collect()
    assert reports.anomaly_page(spark, tables_dir, offset=len(everything)).collect() == []
    recs = reports.recommendation_page(spark, tables_dir, category="IDLE_ZOMBIE").collect()
    assert all(r.optimization_category == "idle_zombie" for r in recs)
    assert reports.lookup_resource(spark, tables_dir, "unknown-resource").collect() == []


def test_refresh_run_checks_the_tables_it_wrote(spark, small_tables_dir):
    written, fresh = ({r.test_name: (r.passed, r.details) for r in job(spark, small_tables_dir).collect()}
                      for job in (pipeline.usage_refresh_run, warehouse.integrity_checks))
    assert written == fresh and len(fresh) == 37
