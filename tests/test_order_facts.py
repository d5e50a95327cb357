"""The fact table equals a plain recount of all rows, however these are dealt into loads."""

import datetime as dt
import random

import pytest

from tests.helpers import at
from tidewater.plans.order_facts import OrderFacts

AMOUNTS = "order_id long, amount double, ts timestamp, seq long"
ITEMS = "order_id long, item_id long, ts timestamp, seq long"


def recount(amounts, items):
    found = {}
    for order in {r[0] for r in amounts + items}:
        paid, held = {r for r in amounts if r[0] == order}, {r for r in items if r[0] == order}
        times = [r[2] for r in paid | held]
        found[order] = (min(times).date(), max(times).replace(tzinfo=None), max(paid, key=lambda r: r[3])[1] if paid else None, len(held), sorted({r[1] for r in held}))
    return found


def stored(facts):
    rows = facts.read().collect()
    assert len(rows) == len({r.order_id for r in rows})
    return {r.order_id: (r.order_day, r.last_ts, r.amount, r["items"], r.item_ids) for r in rows}


def logs(seed):
    rng = random.Random(seed)
    start = at("2024-03-01", "20:00")
    # Order 0 holds a third of all rows.
    order = lambda: 0 if rng.random() < 0.33 else rng.randrange(1, 12)
    moment = lambda: start + dt.timedelta(minutes=rng.randrange(60 * 72))
    return ([(order(), float(rng.randrange(50)), moment(), i) for i in range(30)], [(order(), rng.randrange(6), moment(), i) for i in range(40)])


def merge(spark, facts, amounts, items):
    facts.merge(spark.createDataFrame(amounts, AMOUNTS), spark.createDataFrame(items, ITEMS))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_loads_give_the_same_table(spark, tmp_path, seed):
    amounts, items = logs(seed)
    rng, facts = random.Random(seed), OrderFacts(spark, str(tmp_path))
    done_amounts, done_items = [], []
    for _ in range(3):  # loads overlap, repeat rows and come in any order
        a, i = rng.choices(amounts, k=14), rng.choices(items, k=18)
        merge(spark, facts, a, i)
        done_amounts, done_items = done_amounts + a, done_items + i
        assert stored(facts) == recount(done_amounts, done_items)
    merge(spark, facts, amounts, items)
    assert stored(facts) == recount(amounts, items)


def test_an_early_row_moves_its_order_and_empties_the_old_day(spark, tmp_path):
    facts = OrderFacts(spark, str(tmp_path))
    merge(spark, facts, [(1, 5.0, at("2024-03-03", "10:00"), 7)], [])
    merge(spark, facts, [(1, 4.0, at("2024-03-01", "23:59:59"), 3)], [])
    assert stored(facts) == {1: (dt.date(2024, 3, 1), dt.datetime(2024, 3, 3, 10), 5.0, 0, [])}


def test_a_known_load_writes_nothing_and_other_days_keep_their_files(spark, tmp_path):
    facts = OrderFacts(spark, str(tmp_path))
    first, second = [(1, 5.0, at("2024-03-03", "10:00"), 7)], [(2, 6.0, at("2024-03-04", "10:00"), 8)]
    merge(spark, facts, first, [])
    before = facts.manifest()
    merge(spark, facts, first, [])
    assert facts.manifest() == before
    merge(spark, facts, second, [])
    assert before[1].items() <= facts.manifest()[1].items()


def test_a_load_that_stopped_midway_changes_nothing_and_can_be_run_again(spark, tmp_path, monkeypatch):
    facts = OrderFacts(spark, str(tmp_path))
    amounts, items = logs(3)
    merge(spark, facts, amounts[:10], items[:10])
    write = facts._write

    def stops(part, *rest):
        if part == "seen":
            raise InterruptedError
        write(part, *rest)

    monkeypatch.setattr(facts, "_write", stops)
    with pytest.raises(InterruptedError):
        merge(spark, facts, amounts, items)
    assert stored(facts) == recount(amounts[:10], items[:10])
    monkeypatch.undo()
    merge(spark, facts, amounts, items)
    assert stored(facts) == recount(amounts, items)


def test_an_empty_table_takes_empty_loads(spark, tmp_path):
    facts = OrderFacts(spark, str(tmp_path))
    merge(spark, facts, [], [])
    assert stored(facts) == {}
