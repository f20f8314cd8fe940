import os

import pytest

from conftest import DATA_DIR, assert_same, duck
from starsift.plans import rating as R

BASES = [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))]


@pytest.mark.parametrize("base", BASES)
def test_rating_dataset_matches_reference_sql(spark, base):
    path = os.path.join(DATA_DIR, base)
    assert_same(R.build_rating_dataset(spark, path), duck(path), R.BUILD_RATING_DATASET_SQL)
