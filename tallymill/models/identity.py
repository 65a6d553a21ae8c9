"""Entity resolution: link the customer ids that belong to the same person.

A name match is either a duplicate record or a namesake (a different person with a matching name). Duplicates are
equally likely for rare and common names, while namesakes scale with a match's exposure (see `name_matching`).
Expectation maximisation (EM) uses that difference to estimate both rates without labels. It also fits the number of ids
per person, to distinguish one person with several ids from many people entered under one generic name. Matches that are
more likely duplicates than namesakes become edges, and each connected component is one person.
"""

import json
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expm1,
    from_json,
    greatest,
    lit,
    log2,
    rint,
    when,
)

from tallymill.models.name_matching import (
    GROUP_KEYS,
    MAX_EDITS,
    SAME_ACCOUNT,
    build_block_members,
    summarise_groups,
    find_matches,
)
from tallymill.operators.components import connected_components
from tallymill.operators.rows import union_tables
from tallymill.operators.skew import salted_join
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint

EM_PASSES = 200


def fit_namesake_odds(
    exposures: np.ndarray,
    match_counts: np.ndarray,
    num_groups: int,
    total_exposure: float,
) -> float:
    """Estimate the namesake-to-duplicate odds per unit of exposure from a histogram of matches by exposure.

    A group's match count is modelled as Poisson with mean `duplicate_rate + namesake_rate * exposure`.
    """
    duplicate_rate, namesake_rate = 0.01, 1.0
    for _ in range(EM_PASSES):
        duplicates = (
            match_counts * duplicate_rate / (duplicate_rate + namesake_rate * exposures)
        ).sum()
        duplicate_rate = (duplicates + 1) / (num_groups + 100)
        namesake_rate = (match_counts.sum() - duplicates + 1) / (total_exposure + 1)
    return float(namesake_rate / duplicate_rate)


def fit_single_person_ratios(sizes: np.ndarray, group_counts: np.ndarray) -> np.ndarray:
    """Estimate the probability that a group of each size is a single person, relative to a group of two.

    The input is a histogram of group sizes above 1. It is modelled as a mixture of a geometric distribution (ids per
    person) and a heavy-tailed one (sizes of multi-person groups).
    """
    extra_id_prob, multi_person_prior = 0.1, 0.01

    def single_person_posterior(size: np.ndarray) -> np.ndarray:
        single_person_mass = (
            (1 - multi_person_prior) * (1 - extra_id_prob) * extra_id_prob ** (size - 2)
        )
        return single_person_mass / (
            single_person_mass + multi_person_prior / size / (size - 1)
        )

    for _ in range(EM_PASSES):
        single_person_counts = group_counts * single_person_posterior(sizes)
        extra_id_prob = (single_person_counts @ (sizes - 2) + 1) / (
            single_person_counts @ (sizes - 1) + 10
        )
        multi_person_prior = (group_counts.sum() - single_person_counts.sum() + 1) / (
            group_counts.sum() + 100
        )
    return (
        single_person_posterior(sizes)
        / single_person_posterior(np.append(sizes, 2)).max()
    )


def _fit_size_penalty(groups: DataFrame) -> Column:
    """Fit a multiplier that discounts match probability by group size.

    The same-account scope is exempt, since unrelated people do not share an account. The histogram is safe to collect:
    distinct sizes sum to at most the number of ids n, so it has O(sqrt(n)) rows.
    """
    may_be_multi_person = (col("scope") != SAME_ACCOUNT) & (col("size") > 1)
    histograms = defaultdict(list)
    for scope, *size_bin in sorted(
        groups.where(may_be_multi_person).groupBy("scope", "size").count().collect()
    ):
        histograms[scope].append(size_bin)
    ratios = {
        f"{scope} {size}": ratio
        for scope, bins in histograms.items()
        for (size, _), ratio in zip(
            bins, fit_single_person_ratios(*np.transpose(bins)).tolist()
        )
    }
    penalty = from_json(lit(json.dumps(ratios)), "map<string, double>")[
        concat_ws(" ", "scope", "size")
    ]
    return coalesce(penalty, lit(1.0))


def _fit_match_probability(groups: DataFrame, matches: DataFrame) -> Column:
    """Fit the match probability per scope and edit distance, using a histogram of under 100 bins over all groups.

    A group counts as one match however many namesakes it contains, so the fit uses the probability of at least one.
    """
    namesake_prob = -expm1(-col("exposure"))
    binned_prob = F.pow(2, rint(log2(greatest(namesake_prob, lit(1e-18)))))
    totals = groups.groupBy("scope").agg(F.count("*"), F.sum(namesake_prob)).collect()
    scope_totals = defaultdict(
        lambda: (0, 0.0),
        {scope: (count, exposure) for scope, count, exposure in totals},
    )
    histograms = defaultdict(list)
    for scope, distance, *exposure_bin in (
        matches.groupBy("scope", "distance", binned_prob).count().collect()
    ):
        histograms[scope, distance].append(exposure_bin)

    def fit_odds(scope: str, distance: int) -> Column:
        fitted_odds = fit_namesake_odds(
            *np.reshape(histograms[scope, distance], (-1, 2)).T, *scope_totals[scope]
        )
        return when(
            (col("scope") == scope) & (col("distance") == distance), fitted_odds
        )

    match_types = [
        (scope, distance)
        for scope, max_edits in MAX_EDITS.items()
        for distance in range(max_edits + 1)
    ]
    namesake_odds = coalesce(*(fit_odds(*match_type) for match_type in match_types))
    return 1 / (1 + namesake_odds * col("exposure"))


def link_customers(
    customers: DataFrame, accounts: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return edges (`hub_a`, `hub_b`) between customer ids whose match `probability` is at least `min_probability`."""
    members = checkpoint(build_block_members(customers, accounts))
    groups = checkpoint(summarise_groups(members))
    matches = checkpoint(find_matches(groups))
    scored = matches.withColumn(
        "probability",
        _fit_match_probability(groups, matches) * _fit_size_penalty(groups),
    )
    accepted = scored.where(col("probability") >= min_probability)
    exact = members.join(accepted.where(col("distance") == 0), GROUP_KEYS).withColumn(
        "hub_b", col("customer_id")
    )
    edges = union_tables([exact, accepted.where(col("distance") > 0)])
    return edges.where(col("hub_a") != col("hub_b")).select(
        "hub_a", "hub_b", "probability"
    )


def resolve_identities(
    customers: DataFrame, accounts: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Map each customer id to a `person_id` (the person's minimum customer id) and that person's `id_count`.

    `match_probability` is the highest probability among the id's edges, or null if the id is unmatched.
    """
    edges = checkpoint(link_customers(customers, accounts, min_probability))
    id_records = union_tables(
        [
            customers.select("customer_id").dropna(),
            edges.select(
                explode(array("hub_a", "hub_b")).alias("customer_id"), "probability"
            ),
            connected_components(edges.select("hub_a", "hub_b")).withColumnRenamed(
                "node", "customer_id"
            ),
        ]
    )
    ids = checkpoint(
        id_records.groupBy("customer_id").agg(
            coalesce(F.min("component"), "customer_id").alias("person_id"),
            F.round(F.max("probability"), 4).alias("match_probability"),
        )
    )
    counts = ids.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return salted_join(ids, counts, ["person_id"]).select(
        "customer_id", "person_id", "id_count", "match_probability"
    )


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer ids to person ids, allowing for reordered, misspelt or changed names."""
    folder = DataFolder(spark, data_dir)
    return resolve_identities(folder.customers(), folder.accounts())
