"""Purchase sequences against a search without pruning, and the bounds of suspect lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tillroll.operators import sequences, suspects

LINES = "customer_id int, stock_code string, invoice_date timestamp_ntz"


def followed(history: dict, codes: tuple) -> bool:
    """Whether a history {moment: codes} holds the codes at later and later moments."""
    left = list(codes)
    for moment in sorted(history):
        if left and left[0] in history[moment]:
            left.pop(0)
    return not left


def all_sequences(rows: list[tuple], least: int) -> dict[tuple, tuple[int, float]]:
    """Every frequent sequence with its followers, by trying all codes at each end."""
    histories = defaultdict(lambda: defaultdict(set))
    for customer, code, moment in rows:
        if code is not None and moment is not None:
            histories[customer][moment].add(code)
    codes = {r[1] for r in rows if r[1] is not None}
    found, before = {}, {(): 0}
    while before:
        tried = {(*s, c): sum(followed(h, (*s, c)) for h in histories.values()) for s in before for c in codes}
        before = {s: n for s, n in tried.items() if n >= least}
        found |= before
    return {s: (n, n / found[s[:-1]]) for s, n in found.items() if len(s) > 1}


def test_sequences_equal_a_search_without_pruning(spark):
    rng = random.Random(5)
    day = dt.datetime(2024, 3, 1, 9)
    rows = [
        (rng.choice([None, *range(24)]), rng.choice(["A", "B", "b", "C", "D", None]), rng.choice([None, *(day + dt.timedelta(hours=h) for h in range(9))]))
        for _ in range(600)
    ]
    lines = spark.createDataFrame(rows + rows[:20], LINES)
    expected = all_sequences(rows, 10)
    assert max(map(len, expected)) > 2
    got = {tuple(r.stock_codes): (r.n_customers, r.confidence) for r in sequences.purchase_sequences(lines).collect()}
    assert got == expected


def test_purchases_at_one_moment_are_no_sequence(spark):
    now = dt.datetime(2024, 3, 1)
    same = spark.createDataFrame([(i, code, now) for i in range(20) for code in "AB"], LINES)
    assert sequences.purchase_sequences(same).count() == 0
    assert sequences.purchase_sequences(same.limit(0)).count() == 0


def test_values_on_the_bounds_are_not_suspect(spark):
    """Exactly 100 times the units, and 10 times or a tenth of the price, still pass."""
    usual = [("A", 2, 0.3)] * 9
    odd = [("A", 200, 0.3), ("A", 201, 0.3), ("A", 2, 3.0), ("A", 2, 3.001), ("A", 2, 0.03), ("A", 2, 0.029), ("A", 900, 9e17), (None, 5000, 7.0)]
    rows = [(None, code, None, n, None, price, 1, None) for code, n, price in [*usual, *odd]]
    names = "invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, unit_price double, customer_id int, country string"
    got = suspects.suspect_lines(spark.createDataFrame(rows, names)).collect()
    assert sorted((r.quantity, r.unit_price, r.reason) for r in got) == [(2, 0.029, "price"), (2, 3.001, "price"), (201, 0.3, "quantity"), (900, 9e17, "both")]
    assert {(r.usual_quantity, r.usual_price) for r in got} == {(2, 0.3)}
