"""Dimension tables kept by streams equal the batch jobs, in any division into batches and under changing rules."""

import os

from pyspark.sql import functions as F

from cartwheel.operators import dims, routing
from cartwheel.plans.trade import db_feed, dim_feed
from cartwheel.streaming import dimensions
from tests.test_click_streams import append_log
from tests.test_dims_cases import e, feed, rules_df
from tests.test_fact_streams import land, same

sorted_cells = lambda rows, column="cells": rows.withColumn(column, F.array_sort(F.map_entries(column)))


def test_dimensions_and_mirror(spark, sf0001, scratch_dir):
    for name, changes, keep, expected, column in [
        ("dims", dim_feed(spark, sf0001), dimensions.keep_dimensions, dims.dim_upsert, "cells"),
        ("mirror", db_feed(spark, sf0001), dimensions.keep_mirror, dims.source_table_mirror, "row"),
    ]:
        landed = os.path.join(scratch_dir, name)
        for part in ("seq % 3 = 2", "seq % 3 = 0", "seq % 3 = 1"):  # deletes and later writes come before earlier ones
            append_log(changes.where(part), landed, "seq")
            kept = keep(spark, landed, os.path.join(scratch_dir, f"{name}-out"), buckets=2, compact_every=2)
        assert same(sorted_cells(kept, column), sorted_cells(expected(changes), column)), name


def test_rules_are_read_in_every_batch(spark, scratch_dir):
    landed, root, rules = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out"), []
    steps = [
        ((1, "r", 0, "t", "dim_t", "id,a", "info", "id"), e(10, "t", "c", {"id": "1", "a": "x", "b": "y"}, ts_ms=50)),
        ((2, "u", 100, "t", "dim_t", "id,b", "info", "id"), e(11, "t", "c", {"id": "2", "a": "x"}, ts_ms=150)),
        ((3, "d", 200, "t", "dim_t", "id,b", "info", "id"), e(12, "t", "c", {"id": "3"}, ts_ms=250)),
    ]
    changes, seen = [], []
    for rule, change in steps:
        rules.append(rule)
        changes.append(change)
        land(spark, [change], landed)
        kept = dimensions.keep_routed_dimensions(spark, landed, root, lambda: rules_df(spark, rules), buckets=2)
        assert same(sorted_cells(kept), sorted_cells(routing.dim_build(feed(spark, changes), rules_df(spark, rules))))
        seen.append({r.row_key: r.cells for r in kept.collect()})
    assert seen == [{"1": {"id": "1", "a": "x"}}, {"1": {"id": "1", "b": "y"}, "2": {"id": "2"}}, {}]
