from hazardlake.plans import marine
from tests.frames import assert_same, duck


def test_marine_answers_match_sql(spark, mid_dir):
    con = duck(mid_dir)
    assert_same(marine.latest_quake_version(spark, mid_dir), con, marine.LATEST_QUAKES_SQL)
    assert_same(marine.spatial_cell_key(spark, mid_dir), con, marine.SPATIAL_CELL_KEY_SQL)
    assert_same(marine.vessel_latest_position(spark, mid_dir), con, marine.VESSEL_LATEST_SQL)
    assert_same(marine.vessel_track_quality(spark, mid_dir), con, marine.TRACK_QUALITY_SQL)
    assert_same(marine.vessel_density_grid(spark, mid_dir), con, marine.DENSITY_GRID_SQL)
    assert_same(marine.quake_vessel_proximity(spark, mid_dir), con, marine.QUAKE_VESSEL_PROXIMITY_SQL)
    assert_same(marine.quake_vessel_exposure(spark, mid_dir), con, marine.QUAKE_VESSEL_EXPOSURE_SQL)
    assert_same(marine.buoy_anomaly_flags(spark, mid_dir), con, marine.BUOY_FLAGS_SQL)
