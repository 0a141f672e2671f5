"""Test concurrent execution of Spark actions."""

from functools import partial
from threading import Barrier

from spokehouse.runtime.parallel import run_concurrently


def test_each_action_inherits_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=30)

    def set_and_read_label(label):
        inherited_owner = sc.getLocalProperty("test.owner")
        sc.setLocalProperty("test.label", label)
        barrier.wait()
        return inherited_owner, sc.getLocalProperty("test.label")

    sc.setLocalProperty("test.owner", "caller")
    results = run_concurrently(
        spark, [partial(set_and_read_label, label) for label in "abc"]
    )
    assert results == [("caller", label) for label in "abc"]
