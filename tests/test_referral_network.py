"""Networks of referrals against a walk along every chain."""

import datetime as dt
import random

import pytest

from saleslake.operators.referral_network import referral_revenue


@pytest.mark.parametrize("above", [
    [None, *range(40)],  # one long chain
    [1, 2, 0, 0, 3, 4, 6, 8, 7, 7, None, 10],  # a circle of three with a branch, somebody's own referral, a circle of two
    [random.Random(5).randrange(60) for _ in range(60)],
    [None] * 3,
])
def test_networks_equal_a_walk(spark, above):
    # Made-up referrals for the test: customer i was referred by above[i] and bought for i dollars and one cent.
    day = dt.date(2025, 1, 1)
    referrals = spark.createDataFrame([(f"c{a}", f"c{i}", day) for i, a in enumerate(above) if a is not None] + [("c1", None, day), ("c1", "c2", None)],
                                      "referrer_id string, referred_id string, referral_date date")
    sales = spark.createDataFrame([(f"c{i}", day, i + 0.01) for i in range(len(above))], "customer_id string, transaction_date date, total_amount double")
    network: dict[str, set[int]] = {}
    direct: dict[str, set[int]] = {}
    for i, a in enumerate(above):
        if a is not None and a != i:
            direct.setdefault(f"c{a}", set()).add(i)
        seen, at = set(), i
        while above[at] is not None and above[at] != at and above[at] not in seen:
            at = above[at]
            seen.add(at)
            if at != i:
                network.setdefault(f"c{at}", set()).add(i)

    def money(found):
        return len(found), sum(100 * i + 1 for i in found) / 100

    expected = {name: (*money(direct[name]), *money(network[name])) for name in direct}
    assert {r[0]: tuple(r[1:]) for r in referral_revenue(referrals, sales).collect()} == expected
