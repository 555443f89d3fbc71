"""Each job against an independent DuckDB statement of its result, at sf0.01."""

import pytest

from blockwatch import jobs
from tests.compare import assert_same, duck

CASES = {
    "canonical_key": (jobs.canonical_key, jobs.CANONICAL_KEY_SQL),
    "event_timestamp": (jobs.event_timestamp, jobs.EVENT_TIMESTAMP_SQL),
    "recode_category": (jobs.recode_category, jobs.RECODE_CATEGORY_SQL),
    "age_band": (jobs.age_band, jobs.AGE_BAND_SQL),
    "boolean_flag": (jobs.boolean_flag, jobs.BOOLEAN_FLAG_SQL),
    "hundred_block": (jobs.hundred_block, jobs.HUNDRED_BLOCK_SQL),
    "numeric_label": (jobs.numeric_label, jobs.NUMERIC_LABEL_SQL),
    "contract_projection": (jobs.contract_projection, jobs.CONTRACT_PROJECTION_SQL),
    "year_manifest": (jobs.year_manifest, jobs.YEAR_MANIFEST_SQL),
    "demographic_counts": (jobs.demographic_counts, jobs.DEMOGRAPHIC_COUNTS_SQL),
    "cumulative_daily": (jobs.cumulative_daily, jobs.CUMULATIVE_DAILY_SQL),
    "court_case_flag": (jobs.court_case_flag, jobs.COURT_CASE_FLAG_SQL),
    "court_case_share": (jobs.court_case_share, jobs.COURT_CASE_SHARE_SQL),
    "combine_shards": (jobs.combine_shards, jobs.COMBINE_SHARDS_SQL),
    "dedupe_first": (jobs.dedupe_first, jobs.DEDUPE_FIRST_SQL),
    "gate_null_keys": (jobs.gate_null_keys, jobs.GATE_NULL_KEYS_SQL),
    "gate_row_drift": (jobs.gate_row_drift, jobs.GATE_ROW_DRIFT_SQL),
    "gate_contract": (jobs.gate_contract, jobs.GATE_CONTRACT_SQL),
    "street_directory": (jobs.street_directory, jobs.STREET_DIRECTORY_SQL),
    "block_rollup": (jobs.block_rollup, jobs.BLOCK_ROLLUP_SQL),
    "block_ids": (jobs.block_ids, jobs.BLOCK_IDS_SQL),
    "previous_total": (jobs.previous_total, jobs.PREVIOUS_TOTAL_SQL),
    "reproject": (jobs.reproject, jobs.REPROJECT_SQL),
    "geofence": (jobs.geofence, jobs.GEOFENCE_SQL),
    "point_in_polygon": (jobs.point_in_polygon, jobs.POINT_IN_POLYGON_SQL),
    "geo_enrich": (jobs.geo_enrich, jobs.GEO_ENRICH_SQL),
    "repair_candidates": (jobs.repair_candidates, jobs.REPAIR_CANDIDATES_SQL),
    "backfill_location": (jobs.backfill_location, jobs.BACKFILL_LOCATION_SQL),
    "union_branches": (jobs.union_branches, jobs.UNION_BRANCHES_SQL),
    "location_audit": (jobs.location_audit, jobs.LOCATION_AUDIT_SQL),
    "invalidate_location": (jobs.invalidate_location, jobs.INVALIDATE_LOCATION_SQL),
    "area_year_counts": (jobs.area_year_counts, jobs.AREA_YEAR_COUNTS_SQL),
    "scan_feed": (jobs.scan_feed, jobs.SCAN_FEED_SQL),
    "scan_street_segments": (jobs.scan_street_segments, jobs.SCAN_STREET_SEGMENTS_SQL),
    "court_shards_finalize": (jobs.court_shards_finalize, jobs.COURT_SHARDS_FINALIZE_SQL),
    "sink_court_json": (jobs.sink_court_json, jobs.SINK_COURT_JSON_SQL),
    "sink_ledger_csv": (jobs.sink_ledger_csv, jobs.SINK_LEDGER_CSV_SQL),
    "sink_yearly_geojson": (jobs.sink_yearly_geojson, jobs.SINK_YEARLY_GEOJSON_SQL),
    "sink_gzip_json": (jobs.sink_gzip_json, jobs.SINK_GZIP_JSON_SQL),
    "page_years": (jobs.page_years, jobs.PAGE_YEARS_SQL),
    "page_as_of": (jobs.page_as_of, jobs.PAGE_AS_OF_SQL),
    "gate_aligned_lengths": (jobs.gate_aligned_lengths, jobs.GATE_ALIGNED_LENGTHS_SQL),
    "page_annual_totals": (jobs.page_annual_totals, jobs.PAGE_ANNUAL_TOTALS_SQL),
    "page_ytd_totals": (jobs.page_ytd_totals, jobs.PAGE_YTD_TOTALS_SQL),
    "annual_ytd_totals": (jobs.annual_ytd_totals, jobs.ANNUAL_YTD_TOTALS_SQL),
    "gate_year_rollover": (jobs.gate_year_rollover, jobs.GATE_YEAR_ROLLOVER_SQL),
    "ledger_upsert": (jobs.ledger_upsert, jobs.LEDGER_UPSERT_SQL),
    "gate_monotonic_total": (jobs.gate_monotonic_total, jobs.GATE_MONOTONIC_TOTAL_SQL),
    "latest_per_series": (jobs.latest_per_series, jobs.LATEST_PER_SERIES_SQL),
    "sink_year_totals": (jobs.sink_year_totals, jobs.SINK_YEAR_TOTALS_SQL),
    "homicide_year_end_forecast": (jobs.homicide_year_end_forecast, jobs.HOMICIDE_YEAR_END_FORECAST_SQL),
    "court_case_delay": (jobs.court_case_delay, jobs.COURT_CASE_DELAY_SQL),
    "weekly_court_update": (jobs.weekly_court_update, jobs.WEEKLY_COURT_UPDATE_SQL),
    "repair_accuracy": (jobs.repair_accuracy, jobs.REPAIR_ACCURACY_SQL),
    "repeat_locations": (jobs.repeat_locations, jobs.REPEAT_LOCATIONS_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf001, con):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), con, sql, digits=4 if name in ("reproject",) else 6)
