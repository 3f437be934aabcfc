"""Session helpers."""

from adstream.session import scale_settings


def test_scale_settings_size_partitions_to_the_input():
    small = scale_settings(10 * 1024 ** 2, 8)
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
