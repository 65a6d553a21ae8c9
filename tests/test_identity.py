"""Tests for identity resolution on synthetic customer records."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tallymill import schemas
from tallymill.models.identity import (
    fit_namesake_odds,
    fit_single_person_ratios,
    resolve_identities,
)
from tests.support import make_dataframe

DUPLICATE_VARIANTS = {
    "shouted": lambda given, family, join_date: (
        f" {given}  {family} ".upper(),
        join_date,
    ),
    "inverted": lambda given, family, join_date: (f"{family}, {given}", join_date),
    "swapped_and_later": lambda given, family, join_date: (
        f"{family} {given}",
        join_date + timedelta(days=900),
    ),
    "transposed": lambda given, family, join_date: (
        f"{given[1]}{given[0]}{given[2:]} {family}",
        join_date,
    ),
    "misspelt_and_undated": lambda given, family, join_date: (
        f"{given} {family[:-1]}",
        None,
    ),
    "married": lambda given, family, join_date: (
        f"{given} {family}-Tarnwick",
        join_date + timedelta(days=400),
    ),
    "accented": lambda given, family, join_date: (
        f"{given}́ {family}̈".replace("a", "á"),
        None,
    ),
}


@pytest.fixture(scope="module")
def person_of(spark):
    rng = random.Random(3)

    def random_name():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
        ).title()

    def random_date():
        return date(2015, 1, 1) + timedelta(days=rng.randrange(2000))

    given_names = [random_name() for _ in range(150)]
    people = [
        (rng.choice(given_names), random_name(), random_date()) for _ in range(700)
    ]
    rows = [
        (f"first{i}", f"{given} {family}", join_date)
        for i, (given, family, join_date) in enumerate(people)
    ]
    for i, (kind, make_variant) in enumerate([*DUPLICATE_VARIANTS.items()] * 8):
        rows.append((f"second:{kind}:first{i}", *make_variant(*people[i])))
    rows += [
        (f"namesake{i}", "Jo Common", date(2001, 1, 1) + timedelta(days=i))
        for i in range(30)
    ]
    rows += [(f"crowd{i}", "Walk In", date(1970, 1, 1)) for i in range(400)]
    rows += [
        (f"nameless{i}", name, date(2020, 1, 1))
        for i, name in enumerate(["UNKNOWN", "", None, "?"] * 2)
    ]
    rows += [
        ("joint1", "Orla Penhallow", random_date()),
        ("joint2", "Orla Pnehallow", random_date()),
        (None, "Orla Penhallow", None),
    ]
    accounts = [
        ("shared", holder, "checking", "1.00")
        for holder in ("joint1", "joint2", "first600", None)
    ]
    joint_holder_names = {
        "many": ["Ysolde Quarrender"] * 6,
        "renamed": ["Ottoline Harrowgate", "Vexley, Ottoline"],
        "family": ["Brannoch Tulliver", "Sefa Tulliver"],
        "siblings": ["Tulliver Ansa", "Tulliver Corwen"],
    }
    for kind, names in joint_holder_names.items():
        join_date = random_date()
        rows += [(f"{kind}{i}", name, join_date) for i, name in enumerate(names)]
        accounts += [
            (kind, f"{kind}{i}", "checking", "1.00") for i in range(len(names))
        ]

    resolved_df = resolve_identities(
        make_dataframe(spark, schemas.CUSTOMERS, rows * 2),
        make_dataframe(spark, schemas.ACCOUNTS, accounts),
    )
    resolved_rows = resolved_df.collect()
    assert sorted(row.customer_id for row in resolved_rows) == sorted(
        row[0] for row in rows if row[0]
    )
    return {row.customer_id: row.person_id for row in resolved_rows}


@pytest.mark.parametrize("kind", DUPLICATE_VARIANTS)
def test_duplicates_resolve_to_original_record(person_of, kind):
    duplicate_ids = [key for key in person_of if key.startswith(f"second:{kind}:")]
    assert [person_of[key] for key in duplicate_ids] == [
        key.split(":")[2] for key in duplicate_ids
    ]


@pytest.mark.parametrize(
    "prefix", ["first", "namesake", "crowd", "nameless", "family", "siblings"]
)
def test_distinct_people_are_not_merged(person_of, prefix):
    assert all(
        person_id == key
        for key, person_id in person_of.items()
        if key.startswith(prefix)
    )


def test_shared_account_allows_looser_match(person_of):
    assert person_of["joint2"] == "joint1"


def test_merges_all_ids_of_person_with_rare_name(person_of):
    assert {person_of[f"many{i}"] for i in range(6)} == {"many0"}


def test_matches_on_given_name_join_date_and_account_despite_surname_change(person_of):
    assert person_of["renamed1"] == "renamed0"


def test_learns_distribution_of_ids_per_person():
    group_sizes = np.array([2, 3, 4, 5, 6, 300])
    many_ids_ratios = fit_single_person_ratios(
        group_sizes, np.array([500, 250, 125, 60, 30, 5])
    )
    few_ids_ratios = fit_single_person_ratios(
        group_sizes, np.array([1000, 5, 2, 1, 1, 5])
    )
    assert many_ids_ratios[4] > 0.9 and few_ids_ratios[4] < 0.1
    assert many_ids_ratios[5] < 1e-6 and few_ids_ratios[0] == 1


def test_recovers_namesake_odds_without_labels():
    exposures = np.array([1e-6, 1e-3, 0.1, 0.5])
    group_counts = np.array([800_000, 100_000, 80_000, 20_000])
    matches = group_counts * (0.02 + 0.6 * exposures)
    assert fit_namesake_odds(
        exposures, matches, group_counts.sum(), group_counts @ exposures
    ) == pytest.approx(30, rel=0.01)
