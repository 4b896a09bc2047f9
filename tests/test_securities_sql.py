"""Security-master jobs against DuckDB over the same tables."""

import pytest
from marketspark.sources.lake import Lake


def test_snapshots_survive_empty_input_and_must_exist(spark, lake_root):
    lake = Lake(spark, lake_root)
    with pytest.raises(FileNotFoundError):
        lake.read_snapshot("codes")
    assert lake.write_snapshot(spark.range(3), "codes")
    assert not lake.write_snapshot(spark.range(0), "codes")
    assert lake.read_snapshot("codes").count() == 3
