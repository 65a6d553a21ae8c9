"""Fuzzy matching of customer names, with an estimate of how likely each match is to be coincidental.

Each name is expanded into aliases that normalise case, accents, word order and an appended second surname. Aliases are
compared within blocks: customers with the same join date, customers who share an account, and all customers. Customers
who share both an account and a join date are also compared on given name alone, to detect surname changes.

Customers with the same alias in a block form a group. Matching compares groups rather than individual customers, so
very common names add no extra cost. A group's exposure is the expected number of namesakes in its block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    element_at,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    when,
    zeroifnull,
)

from tallymill.functions.text import fold_name, words
from tallymill.operators.edit_distance import find_similar_text_pairs
from tallymill.operators.rows import union_tables
from tallymill.operators.skew import salted_join
from tallymill.workspace import checkpoint

# Blocking scopes and the maximum edit distance for each. Larger blocks produce more false-positive fuzzy matches.
SAME_DAY = "join_date"
SAME_ACCOUNT = "account"
SAME_BOTH = "account_and_join_date"
EVERYONE = "everyone"
MAX_EDITS = {SAME_DAY: 2, SAME_ACCOUNT: 2, SAME_BOTH: 0, EVERYONE: 1}

BLOCKING_KEYS = ["scope", "circle"]
GROUP_KEYS = [*BLOCKING_KEYS, "alias"]

# Data-entry placeholders for a missing name, in normalised form.
PLACEHOLDER_NAMES = ("", "unknown", "n a", "none", "null")
# Smoothing pseudo-count for a word that occurs in no other name.
UNSEEN_WORD_COUNT = 0.1


def build_aliases(customers: DataFrame) -> DataFrame:
    """Return distinct (`customer_id`, `join_date`, `alias`) rows, excluding null ids and placeholder names.

    `in_usual_order` flags the aliases that are expected to start with the given name.
    """
    normalised = col("folded")
    without_second_surname = regexp_replace(normalised, r"-\p{L}{3,}+\s*$", "")
    given_name_first = regexp_replace("form", r"(?s)^(.*),([^,]*+)$", "$2 $1")
    word_orders = (words(given_name_first), words("form"), sort_array(words("form")))
    aliases = array(*(array_join(order, " ") for order in word_orders))
    return (
        customers.where(isnotnull("customer_id"))
        .withColumn("folded", fold_name("customer_name"))
        .withColumn(
            "form", explode(array_distinct(array(normalised, without_second_surname)))
        )
        .select("customer_id", "join_date", posexplode(aliases).alias("order", "alias"))
        .where(~col("alias").isin(*PLACEHOLDER_NAMES))
        .groupBy("customer_id", "join_date", "alias")
        .agg((F.min("order") == 0).alias("in_usual_order"))
    )


def _infer_given_names(aliases: DataFrame) -> DataFrame:
    """Return, as `alias`, the words that start more names than they end. Excludes surnames sometimes written first."""
    tokens = split("alias", " ")
    end_tokens = posexplode(array(element_at(tokens, -1), element_at(tokens, 1))).alias(
        "begins", "alias"
    )
    rates = (
        aliases.where("in_usual_order")
        .select(end_tokens)
        .groupBy("alias")
        .agg(avg("begins").alias("share"))
    )
    return rates.where(col("share") > 0.5).select("alias")


def build_block_members(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign customer aliases to blocks, returning one row per group and `customer_id`."""
    aliases = checkpoint(build_aliases(customers))
    holders = accounts.select("account_id", "customer_id").dropna().distinct()
    joint_accounts = (
        holders.groupBy("account_id")
        .count()
        .where(col("count") > 1)
        .select("account_id")
    )
    joint_holders = salted_join(
        holders, joint_accounts, ["account_id"], sample_from=accounts
    )
    holder_aliases = checkpoint(
        salted_join(joint_holders, aliases, ["customer_id"], sample_from=accounts)
    )
    dated_aliases = holder_aliases.where(col("in_usual_order") & isnotnull("join_date"))
    first_words = dated_aliases.withColumn("alias", substring_index("alias", " ", 1))
    blocking_rules = {
        SAME_DAY: (
            aliases.where(isnotnull("join_date")),
            col("join_date").cast("string"),
        ),
        SAME_ACCOUNT: (holder_aliases, col("account_id")),
        SAME_BOTH: (
            salted_join(first_words, _infer_given_names(aliases), ["alias"]),
            concat("join_date", "account_id"),
        ),
        EVERYONE: (aliases, lit("")),
    }
    return union_tables(
        df.select(
            lit(scope).alias("scope"),
            blocking_key.alias("circle"),
            "alias",
            "customer_id",
        )
        for scope, (df, blocking_key) in blocking_rules.items()
    ).distinct()


def summarise_groups(members: DataFrame) -> DataFrame:
    """Compute each group's `size`, `hub` (minimum customer id) and `exposure`.

    The namesake probability is estimated from the alias's word frequencies and from customers outside the group with
    the same alias. The group's own size is handled in `identity`, since many ids may belong to a single person.
    """
    groups = checkpoint(
        members.groupBy(*GROUP_KEYS).agg(
            count("*").alias("size"), F.min("customer_id").alias("hub")
        )
    )
    block_sizes = groups.groupBy(*BLOCKING_KEYS).agg(F.sum("size").alias("circle_size"))
    global_count = F.sum(when(col("scope") == EVERYONE, col("size")))
    alias_counts = checkpoint(
        groups.groupBy("alias").agg(global_count.alias("bearers"))
    )
    [(num_aliases, total_count)] = alias_counts.agg(
        count("bearers"), coalesce(F.sum("bearers"), lit(1))
    ).collect()
    namesake_prob = (
        col("word_chance") + zeroifnull(col("bearers") - col("size")) / total_count
    )
    exposure = (namesake_prob * col("circle_size")).alias("exposure")
    enriched = salted_join(
        groups, _with_word_probability(alias_counts, num_aliases), ["alias"]
    )
    return salted_join(enriched, block_sizes, BLOCKING_KEYS, sample_from=groups).select(
        *groups.columns, exposure
    )


def _with_word_probability(aliases: DataFrame, num_aliases: int) -> DataFrame:
    """Add `word_chance`, the probability that another name consists of the same words as the alias."""
    tokens = aliases.withColumn("word", explode(array_distinct(split("alias", " "))))
    # Count only sorted aliases, so that reordered variants of a name do not inflate its word frequencies.
    is_sorted = col("alias") == array_join(sort_array(split("alias", " ")), " ")
    word_counts = tokens.where(isnotnull("bearers") & is_sorted).groupBy("word").count()
    # Also subtract the two records being compared, since each may spell the name differently.
    frequency = (greatest(col("count") - 2, lit(0)) + UNSEEN_WORD_COUNT) / max(
        num_aliases, 1
    )
    probability = exp(F.sum(log(frequency)))
    return (
        salted_join(tokens, word_counts, ["word"])
        .groupBy(*aliases.columns)
        .agg(probability.alias("word_chance"))
    )


def find_matches(groups: DataFrame) -> DataFrame:
    """Return exact matches (groups with several ids, `distance` 0) and fuzzy matches between pairs of groups."""
    exact = groups.where(col("size") > 1).select(
        *GROUP_KEYS, col("hub").alias("hub_a"), "exposure", "size"
    )
    pairs = union_tables(
        _find_similar_aliases(groups, edits)
        for edits in sorted(set(MAX_EDITS.values()) - {0})
    )
    for side in "ab":
        renames = {"alias": f"text_{side}"} | {
            name: f"{name}_{side}" for name in ("hub", "exposure", "size")
        }
        pairs = pairs.join(
            groups.withColumnsRenamed(renames), [*BLOCKING_KEYS, f"text_{side}"]
        )
    max_cols = (
        greatest(f"{name}_a", f"{name}_b").alias(name) for name in ("exposure", "size")
    )
    fuzzy = pairs.select("scope", "distance", "hub_a", "hub_b", *max_cols)
    return union_tables([fuzzy, exact.withColumn("distance", lit(0))])


def _find_similar_aliases(groups: DataFrame, max_edits: int) -> DataFrame:
    scopes = [scope for scope, threshold in MAX_EDITS.items() if threshold == max_edits]
    return find_similar_text_pairs(
        groups.where(col("scope").isin(scopes)), BLOCKING_KEYS, "alias", max_edits
    )
