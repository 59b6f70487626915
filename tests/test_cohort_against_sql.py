"""The cohort jobs against their reference SQL, on the small and odd tables."""

import pytest

from cohortkit.jobs import cohort as J
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (J.patients_clean, J.PATIENTS_CLEAN_SQL),
    (J.patients_clean_nan_compat, J.PATIENTS_CLEAN_NAN_COMPAT_SQL),
    (J.encounter_summary, J.ENCOUNTER_SUMMARY_SQL),
    (J.encounter_summary_alt_site, J.ENCOUNTER_SUMMARY_ALT_SITE_SQL),
    (J.patient_master, J.PATIENT_MASTER_SQL),
    (J.patient_master_without_encounters, J.PATIENT_MASTER_WITHOUT_ENCOUNTERS_SQL),
    (J.summary_age, J.SUMMARY_AGE_SQL),
    (J.summary_race, J.SUMMARY_RACE_SQL),
    (J.summary_smoking, J.SUMMARY_SMOKING_SQL),
    (J.summary_ethnicity, J.SUMMARY_ETHNICITY_SQL),
    (J.summary_sex, J.SUMMARY_SEX_SQL),
    (J.summary_first_race, J.SUMMARY_FIRST_RACE_SQL),
    (J.patient_master_multi_site, J.PATIENT_MASTER_MULTI_SITE_SQL),
    (J.cohort_build, J.COHORT_BUILD_SQL),
    (J.cohort_build_alt_site, J.COHORT_BUILD_ALT_SITE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_matches_sql(job(spark, d), d, sql)
