"""The open-data release: holders can't be recognised, and only rare attributes are hidden."""

from __future__ import annotations

import secrets
from collections import Counter, defaultdict

import pytest

from mensa.operators.release import ATTRIBUTES, open_data_release, write_release
from mensa.plans.queries import fact_table
from tests.conftest import tables

COLUMNS = "account_id string, gender string, student_type string, study_year int, age int, date date, slot int, venue int, stall string, amount decimal(18,2)"


def expected(accounts: dict[str, tuple], k: int) -> dict[str, tuple]:
    """Attributes shown for each account, decided account by account."""
    shown = dict(accounts)
    sizes = Counter(accounts.values())
    rare = [a for a, held in accounts.items() if sizes[held] < k]
    pairs = Counter(accounts[a][:2] for a in rare)
    for a in rare:
        shown[a] = (*accounts[a][:2], None, None) if pairs[accounts[a][:2]] >= k else (None,) * 4
    if sum(held == (None,) * 4 for held in shown.values()) < k:
        shown = {a: held for a, held in shown.items() if held != (None,) * 4}
    return shown


def check(rows, k, secret):
    facts = rows.collect()
    accounts = {r.account_id: tuple(r[c] for c in ATTRIBUTES) for r in facts}
    shown = expected(accounts, k)
    purchase = ("date", "slot", "venue", "stall", "amount")
    want = defaultdict(list)
    for r in facts:
        if r.account_id in shown:
            want[r.account_id].append((*(r[c] for c in purchase), *shown[r.account_id]))
    got = defaultdict(list)
    for r in open_data_release(rows, secret, k).collect():
        got[r.holder].append(tuple(r[c] for c in (*purchase, *ATTRIBUTES)))
    assert len(got) == len(want)
    order = lambda held: sorted(sorted(map(repr, v)) for v in held.values())
    assert order(got) == order(want)
    return shown


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_release_equals_account_by_account_rules(spark, scale):
    check(fact_table(spark, tables(scale)).checkpoint(), 5, "made-up secret")


@pytest.mark.parametrize("alone", [1, 3])
def test_each_step_hides_no_more_than_needed(spark, alone):
    # Made-up holders: three alike, three that share only gender and type, and some that share nothing.
    held = [("F", "U", 1, 20)] * 3 + [("M", "U", year, 21) for year in (1, 2, 3)]
    held += [("F", "P", 1, 30), ("M", "P", 1, 31), ("F", "M", 1, 32)][:alone]
    rows = [(f"{i:010d}", *h, None, 1, 1, "Grill", None) for i, h in enumerate(held) for _ in range(2)]
    shown = check(spark.createDataFrame(rows, COLUMNS), 3, "made-up secret")
    assert len(shown) == (6 if alone == 1 else 9)
    assert open_data_release(spark.createDataFrame([], COLUMNS), "s").count() == 0


def test_the_secret_decides_the_pseudonyms_and_stays_out_of_the_files(spark, scratch):
    facts = fact_table(spark, tables("sf0.001")).checkpoint()
    secret = secrets.token_hex(16)
    first, again, other = (open_data_release(facts, s) for s in (secret, secret, "another"))
    holders = [{r.holder for r in df.select("holder").distinct().collect()} for df in (first, again, other)]
    assert holders[0] == holders[1] and not holders[0] & holders[2]
    write_release(first, f"{scratch}/release")
    text = "\n".join(r.value for r in spark.read.parquet(f"{scratch}/release").selectExpr("to_json(struct(*)) AS value").collect())
    assert secret not in text and not any(r.account_id in text for r in facts.select("account_id").distinct().collect())
