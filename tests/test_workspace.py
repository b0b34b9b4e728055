from pathlib import Path

import pytest

from tallygraph.plans.streams import incremental_load
from tallygraph.sources import filesystem
from tallygraph.workspace import (
    materialize,
    materialize_all,
    release_scratch_tables,
    scratch_scope,
)
from tests.support import settings


@pytest.fixture
def scratch(spark, tmp_path):
    """Yield a function that counts the scratch tables in a shared folder isolated to this test."""
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            yield lambda: len(list(tmp_path.glob("shared/*/scratch-*")))


def test_scratch_scope_releases_all_but_retained_tables(spark, scratch):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            first_df, second_df = materialize_all(spark.range(3), spark.range(2))
            retained_df = retain(first_df.union(second_df))
            assert scratch() == 3
        assert (scratch(), retained_df.count()) == (1, 5)
    assert scratch() == 0


def test_scratch_scope_releases_tables_on_failure(spark, scratch):
    with pytest.raises(ValueError), scratch_scope(spark):
        materialize(spark.range(3))
        raise ValueError
    assert scratch() == 0


def test_only_scratch_tables_can_be_released(spark, scratch, out_dir):
    spark.range(3).write.parquet(out_dir)
    release_scratch_tables(materialize(spark.range(3)), spark.read.parquet(out_dir))
    filesystem.remove_temporary_folder(spark, out_dir)
    assert scratch() == 0
    assert Path(out_dir, "_SUCCESS").exists()


def test_micro_batch_cleans_up_scratch_tables(spark, scratch, awkward_dir, out_dir):
    assert not incremental_load(spark, awkward_dir, out_dir).isEmpty()
    assert scratch() == 0
