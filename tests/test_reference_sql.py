"""Each job against its reference SQL, on the smallest tables and on the odd tables."""

from __future__ import annotations

import pytest

from portolan.plans import reports, snapshots, staging, warehouse
from tests.oracle import assert_same, connect

PAIRS = [
    (staging.scan_arrival_files, staging.SCAN_ARRIVAL_FILES_SQL),
    (staging.rename_raw_columns, staging.RENAME_RAW_COLUMNS_SQL),
    (staging.cast_arrival_columns, staging.CAST_ARRIVAL_COLUMNS_SQL),
    (staging.cast_city_columns, staging.CAST_CITY_COLUMNS_SQL),
    (staging.fill_missing_text, staging.FILL_MISSING_TEXT_SQL),
    (staging.distinct_arrival_rows, staging.DISTINCT_ARRIVAL_ROWS_SQL),
    (staging.default_mode_code, staging.DEFAULT_MODE_CODE_SQL),
    (staging.decode_transport_mode, staging.DECODE_TRANSPORT_MODE_SQL),
    (staging.decode_resident_country, staging.DECODE_RESIDENT_COUNTRY_SQL),
    (staging.decode_visa_type, staging.DECODE_VISA_TYPE_SQL),
    (staging.decode_state_address, staging.DECODE_STATE_ADDRESS_SQL),
    (staging.decode_day_offsets, staging.DECODE_DAY_OFFSETS_SQL),
    (staging.parse_dates_lenient, staging.PARSE_DATES_LENIENT_SQL),
    (staging.validate_code_dictionaries, staging.VALIDATE_CODE_DICTIONARIES_SQL),
    (warehouse.dim_visa_types_job, warehouse.DIM_VISA_TYPES_SQL),
    (warehouse.dim_transport_modes_job, warehouse.DIM_TRANSPORT_MODES_SQL),
    (warehouse.dim_us_states_job, warehouse.DIM_US_STATES_SQL),
    (warehouse.refresh_warehouse_job, warehouse.REFRESH_WAREHOUSE_SQL),
    (warehouse.table_row_counts_job, warehouse.TABLE_ROW_COUNTS_SQL),
    (warehouse.star_quality_gate_job, warehouse.STAR_QUALITY_GATE_SQL),
    (snapshots.append_query_result, snapshots.APPEND_QUERY_RESULT_SQL),
    (snapshots.monthly_staging_snapshot, snapshots.MONTHLY_STAGING_SNAPSHOT_SQL),
    (snapshots.replace_staging_month, snapshots.REPLACE_STAGING_MONTH_SQL),
    (reports.count_by_gender, reports.COUNT_BY_GENDER_SQL),
    (reports.monthly_influx, reports.MONTHLY_INFLUX_SQL),
    (reports.arrivals_by_gender_month_state, reports.ARRIVALS_BY_GENDER_MONTH_STATE_SQL),
    (reports.arrival_share_by_state, reports.ARRIVAL_SHARE_BY_STATE_SQL),
    (reports.foreign_born_share_by_state, reports.FOREIGN_BORN_SHARE_BY_STATE_SQL),
    (reports.arrivals_per_foreign_born_by_state, reports.ARRIVALS_PER_FOREIGN_BORN_BY_STATE_SQL),
    (reports.top_resident_countries_by_month, reports.TOP_RESIDENT_COUNTRIES_BY_MONTH_SQL),
    (reports.arrivals_by_visa_and_mode, reports.ARRIVALS_BY_VISA_AND_MODE_SQL),
    (reports.stay_length_by_visa_type, reports.STAY_LENGTH_BY_VISA_TYPE_SQL),
    (reports.missing_departure_rate_by_country, reports.MISSING_DEPARTURE_RATE_BY_COUNTRY_SQL),
    (reports.age_band_by_gender, reports.AGE_BAND_BY_GENDER_SQL),
    (reports.top_airlines_by_state, reports.TOP_AIRLINES_BY_STATE_SQL),
    (reports.month_over_month_influx_change, reports.MONTH_OVER_MONTH_INFLUX_CHANGE_SQL),
    (reports.cumulative_arrivals_by_state, reports.CUMULATIVE_ARRIVALS_BY_STATE_SQL),
    (reports.invalid_code_report, reports.INVALID_CODE_REPORT_SQL),
    (reports.raw_null_profile, reports.RAW_NULL_PROFILE_SQL),
    (reports.late_capture_records, reports.LATE_CAPTURE_RECORDS_SQL),
    (reports.duplicate_collapse_report, reports.DUPLICATE_COLLAPSE_REPORT_SQL),
    (reports.resent_record_report, reports.RESENT_RECORD_REPORT_SQL),
    (reports.arrivals_per_resident_by_state, reports.ARRIVALS_PER_RESIDENT_BY_STATE_SQL),
    (reports.state_population_profile, reports.STATE_POPULATION_PROFILE_SQL),
    (reports.state_age_profile, reports.STATE_AGE_PROFILE_SQL),
    (reports.age_birth_year_mismatch, reports.AGE_BIRTH_YEAR_MISMATCH_SQL),
    (reports.dominant_race_by_city, reports.DOMINANT_RACE_BY_CITY_SQL),
    (reports.travellers_present_by_state, reports.TRAVELLERS_PRESENT_BY_STATE_SQL),
    (reports.stay_curve_by_visa_type, reports.STAY_CURVE_BY_VISA_TYPE_SQL),
    (warehouse.star_reference_check, warehouse.STAR_REFERENCE_CHECK_SQL),
    (reports.approx_age_quantiles_by_visa, reports.APPROX_AGE_QUANTILES_BY_VISA_SQL),
    (reports.approx_stay_length_quantiles_by_country, reports.APPROX_STAY_LENGTH_QUANTILES_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_small_tables(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), connect(sf_small), sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), connect(odd_dir), sql)
