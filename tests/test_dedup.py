"""Exact and Bloom-filter first-occurrence filters on the order change events."""

from cartwheel.operators import bloom
from cartwheel.plans import trade


def test_bloom_guarantees(spark, sf001):
    exact = {(r.order_id, r.ts_ms): r.seq for r in trade.composite_key_dedup(spark, sf001).collect()}
    got = trade.bloom_key_dedup(spark, sf001, n=1_000_000, fpp=0.01).collect()
    keys = [(r.order_id, r.ts_ms) for r in got]
    assert len(keys) == len(set(keys))
    assert all(exact[(r.order_id, r.ts_ms)] == r.seq for r in got)
    assert len(exact) - len(got) <= 2 * 0.01 * len(exact) + 5


def test_small_filter_still_never_repeats(spark, sf001):
    got = trade.bloom_key_dedup(spark, sf001, n=50, fpp=0.3).collect()
    exact = {(r.order_id, r.ts_ms): r.seq for r in trade.composite_key_dedup(spark, sf001).collect()}
    keys = [(r.order_id, r.ts_ms) for r in got]
    assert len(keys) == len(set(keys)) and all(exact[k] == r.seq for k, r in zip(keys, got))


def test_bloom_size():
    m, k = bloom.bloom_size(1000, 0.01)
    assert 9000 < m < 10000 and k == 7
