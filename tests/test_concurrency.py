from threading import Barrier

import pytest

from assayhouse.concurrency import run_concurrently
from assayhouse.storage import filesystem
from assayhouse.storage.scratch import new_folder, scratch_scope


def test_steps_run_concurrently_and_inherit_local_properties_and_scratch_scope(spark):
    barrier = Barrier(2, timeout=60)

    def step():
        barrier.wait()
        filesystem.make_folder(spark, folder := new_folder(spark, "step"))
        return folder, spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "privacy")
    with scratch_scope():
        folders, teams = zip(*run_concurrently(spark, [step, step]))
        assert all(filesystem.exists(spark, folder) for folder in folders)
    spark.sparkContext.setLocalProperty("team", None)
    assert teams == ("privacy", "privacy")
    assert not any(filesystem.exists(spark, folder) for folder in folders)


def test_exception_propagates_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, *[lambda: completed.append(True)] * 9])
    assert len(completed) == 9
