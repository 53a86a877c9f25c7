"""Stored tables: a new copy replaces what readers see, atomically."""

from __future__ import annotations
from paymatch.sources import store


def test_batch_ids_are_recorded(spark, scratch):
    store.store_table(spark.range(1), scratch, batch_id="b1")
    assert store.is_published_batch(spark, scratch, "b1")
    assert not store.is_published_batch(spark, scratch, "b2")


def test_unknown_source_name_is_an_error(spark, data_dir):
    import pytest

    from paymatch.sources.tables import source_scan

    with pytest.raises(KeyError):
        source_scan(spark, f"{data_dir}/sf0.001", "no_such_source")


def test_the_last_publish_wins_even_if_its_write_began_first(spark, scratch):
    early = store.write_version(spark.range(1), scratch)
    store.store_table(spark.range(2), scratch)
    store.publish(spark, scratch, early)
    assert store.read_table(spark, scratch).count() == 1
