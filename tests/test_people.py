"""People of equal names told apart; all people here are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from bizreg.operators import people
from bizreg.plans import ownership

PARTNERS = "partner_kind tinyint, partner_name string, company_id long, age_band_code tinyint"
PLACES = "company_id long, branch_no short, municipality_code int, activity_code int, email string"


@pytest.fixture(scope="module")
def made_up(spark):
    """Partners with the person behind each: common names belong to many people."""
    rng = random.Random(4)
    partners, places, person_of = [], [], {}
    company = 0
    for person in range(500):
        name = f"José Silva {person % 12}" if person < 250 else f"Rare Name {person}"
        age, town, activity = rng.randint(1, 9), rng.randint(1, 60), rng.randint(1, 40)
        for _ in range(rng.choice([1, 1, 2, 3])):
            company += 1
            at = lambda usual, most: usual if rng.random() < 0.9 else rng.randint(1, most)
            partners.append((2, rng.choice([name, name.upper()]), company, age))
            email = f"p{person}@x" if rng.random() < 0.5 else None
            places.append((company, 1, at(town, 60), at(activity, 40), email))
            person_of[company] = person
    partners += [(2, None, 1, 3), (2, "nobody", None, 3), (1, "a company", 5, 0)]
    return spark.createDataFrame(partners, PARTNERS), spark.createDataFrame(places, PLACES), person_of


def _f1(groups, person_of) -> float:
    found = {p for g in groups for p in combinations(sorted(g), 2)}
    by_person = {}
    for company, person in person_of.items():
        by_person.setdefault(person, []).append(company)
    real = {p for g in by_person.values() for p in combinations(sorted(g), 2)}
    return 2 * len(found & real) / (len(found) + len(real))


def test_beats_equal_names(made_up):
    partners, places, person_of = made_up
    by_name, by_person = {}, {}
    for r in people.same_people(partners, places).collect():
        by_name.setdefault(r["name"], []).append(r["company_id"])
        by_person.setdefault((r["name"], r["first_company_id"], r["n_companies"]), []).append(r["company_id"])
    assert sorted(c for g in by_person.values() for c in g) == sorted(person_of)
    assert all(first == min(g) and n == len(g) for (_, first, n), g in by_person.items())
    assert _f1(by_person.values(), person_of) > 0.85 > 0.5 > _f1(by_name.values(), person_of)


def test_pairs_are_counted_as_if_compared_one_by_one(spark, made_up):
    records = people.person_records(*made_up[:2]).selectExpr("*", "1 AS band").checkpoint()
    rows = records.collect()
    agree = lambda a, b: sum(1 << i for i, c in enumerate(people.ATTRIBUTES) if a[c] is not None and a[c] == b[c])
    want = Counter(agree(a, b) for a, b in combinations(rows, 2) if a["name"] == b["name"])
    assert people.pairs_by_agreement(records)[1].tolist() == [want[m] for m in people.MASKS]
    every = [agree(a, b) for a, b in combinations(rows, 2)]
    rates = [sum(m >> i & 1 for m in every) / len(every) for i in range(len(people.ATTRIBUTES))]
    assert people.agreement_by_chance(records) == pytest.approx(rates)


def test_job_covers_each_name_and_company(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = ownership.same_person_across_companies(spark, folder)
        assert found.count() == found.select("name", "company_id").distinct().count() > 0
    empty = people.same_people(spark.createDataFrame([], PARTNERS), spark.createDataFrame([], PLACES))
    assert empty.count() == 0
