"""Outcome queries against their SQL, and fits that don't depend on the shuffle layout."""

import pytest

from cohortlab.plans import outcomes
from cohortlab.plans import outcomes_sql as s
from oracle_util import assert_matches

CASES = [
    (outcomes.death_record_averages, s.DEATH_RECORD_AVERAGES_SQL),
    (outcomes.survival_curve, s.SURVIVAL_CURVE_SQL),
    (outcomes.mortality_associated_codes, s.MORTALITY_ASSOCIATED_CODES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches(fn(spark, folder), folder, sql)
