import os

import pytest

from conftest import DATA_DIR, assert_same, duck
from starsift.plans import slicing as SL

BASES = [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", [(SL.slice_manifest, SL.SLICE_MANIFEST_SQL),
                                     (SL.slice_reviewer_profiles, SL.SLICE_REVIEWER_PROFILES_SQL),
                                     (SL.build_city_slice, SL.BUILD_CITY_SLICE_SQL),
                                     (SL.choose_city_slice, SL.CHOOSE_CITY_SLICE_SQL)],
                         ids=["manifest", "profiles", "build", "choose"])
def test_matches_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)


def test_choose_with_scaled_limits(spark):
    path = os.path.join(DATA_DIR, "sf0.01")
    out = SL.choose_city_slice(spark, path, min_reviews=100, min_tips=5, lo=200, hi=4000, min_pool_tips=10,
                               min_entropy=0.5, target=1500).collect()
    assert out, "scaled limits should keep some pools"
    assert [r["rank"] for r in sorted(out, key=lambda r: r["rank"])] == list(range(1, len(out) + 1))
    for r in out:
        assert 200 <= r["total_reviews"] <= 4000 and r["n_cities"] in (2, 3)


def test_keys_normalise_and_missing_city_fails(spark, tmp_path):
    path = os.path.join(DATA_DIR, "sf0.01")
    assert SL.normalise_keys(spark, [" Saint  Petersburg , FL", "o'fallon, IL"]) == ["St Petersburg, FL", "O'Fallon, IL"]
    with pytest.raises(ValueError):
        SL.build_city_slice(spark, path, ["Nowhere At All, ZZ"], out=str(tmp_path / "s"))


def test_written_slice_tables(spark, tmp_path):
    path = os.path.join(DATA_DIR, "sf0.01")
    out = str(tmp_path / "slice")
    biz = SL.build_city_slice(spark, path, out=out)
    assert biz.count() > 0
    for t in ("business", "reviews", "tips", "users", "manifest"):
        assert os.path.isdir(os.path.join(out, t))
    m = spark.read.parquet(os.path.join(out, "manifest")).collect()[0]
    assert m["n_business"] == biz.count() and m["n_cities"] == 3


def test_slice_from_raw_json_equals_parquet(spark, tmp_path):
    """Raw JSON Lines exports (written here from the Parquet tables) cut to the same slice."""
    from conftest import rows_of
    path = os.path.join(DATA_DIR, "sf0.001")
    raw = tmp_path / "raw"
    for t in ("businesses", "reviews", "reviewers"):
        spark.read.parquet(os.path.join(path, f"{t}.parquet")).write.json(str(raw / f"{t}.json"))
    keys = SL.default_keys(spark, path)
    from_parquet = SL.build_city_slice(spark, path, keys, out=str(tmp_path / "a"))
    from_json = SL.build_city_slice(spark, str(raw), keys, out=str(tmp_path / "b"))
    assert rows_of(from_json) == rows_of(from_parquet)
    for t in ("reviews", "users", "manifest"):
        assert rows_of(spark.read.parquet(str(tmp_path / "b" / t))) == rows_of(spark.read.parquet(str(tmp_path / "a" / t)))
    assert spark.read.parquet(str(tmp_path / "b" / "tips")).count() == 0
