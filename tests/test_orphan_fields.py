"""Attribute rows split by whether their item exists; only rows that may be repeated are compared."""

from folioflow.operators.quality import _without_repeats, split_orphan_fields
from tests.helpers import bag, make_library


def test_rows_are_split_and_repeats_dropped(spark):
    fields = [(1, 1, 7, "a"), (1, 1, 7, "a"), (1, 1, 7, None), (1, 1, 7, None), (1, 2, 7, "b"), (1, 3, 7, "c"), (1, 3, 7, "c"), (2, 1, 7, "a")]
    lib = make_library(spark, fields=fields, items=[(1, 1, 2, None), (1, 1, 2, None), (1, 2, 2, None)])
    clean, orphans = split_orphan_fields(lib.fields, lib.items, lib.deletions)
    assert bag(clean.collect()) == bag([(1, 1, 7, "a"), (1, 1, 7, None), (1, 2, 7, "b")])
    assert bag(orphans.collect()) == bag([(1, 3, 7, "c", False), (2, 1, 7, "a", False)])
    assert bag(_without_repeats(lib.fields).collect()) == bag(set(fields))
