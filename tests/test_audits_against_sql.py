"""The audit jobs against their reference SQL, on the small and odd tables."""

import pytest

from cohortkit.jobs import audits as A
from tests.conftest import assert_matches_sql, sf_dir

NAMES = ['column_match_report', 'required_columns_check', 'duplicate_audit', 'stage_shapes', 'smoking_group_domain', 'id_quality_report', 'exact_repeated_rows', 'duplicate_encounter_keys', 'smoking_recode_audit', 'status_value_audit', 'missing_sentinel_audit', 'unparseable_encounter_dates', 'extract_profile', 'late_arrival_report', 'hot_key_report', 'orphan_encounters', 'patients_without_encounters', 'duplicate_patient_conflicts', 'encounter_quarantine']


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_sql(spark, folder, name):
    d = sf_dir(folder)
    assert_matches_sql(getattr(A, name)(spark, d), d, getattr(A, name.upper() + "_SQL"))
