"""Activation by site and by language against reference SQL."""

import pytest

from cohortkit.jobs import sites
from tests.conftest import assert_matches_sql, sf_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["rate_by_primary_language", "rate_by_site"])
def test_site_rates_match_sql(spark, folder, name):
    d = sf_dir(folder)
    assert_matches_sql(getattr(sites, name)(spark, d), d, getattr(sites, name.upper() + "_SQL"))
