"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes are partitioned into families by the most widely shared shingle in their prefix (their rarest shingles).
   Prefix filtering prunes nodes that share too few prefix shingles to have a link.
3. The union of each family's prefixes is stored as a sparse shingle-by-family matrix. It gives an upper bound on a
   node's overlap with any member, which determines the other families that the node has to probe.
4. Nodes of equal size that differ only in private shingles, such as copies of one template with different values, are
   equivalent (`twin` in column names). They have the same links to all other nodes, so one representative is searched.
5. Families are split into groups of bounded size. The union of a group's full sets gives another upper bound on the
   overlap, and only qualifying groups are scanned (see `token_groups`).

No candidate is ever dropped to save work, and pairs are never materialized.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.dates import floor_divide
from tallymill.llm.shingles import (
    ShingleOrder,
    prefix_margin,
    extract_shared_shingles,
    signature,
)
from tallymill.llm.tables import (
    replicate_documents,
    row_key,
    stored,
    with_struct_fields,
)
from tallymill.llm.token_groups import (
    GROUP_TOKENS,
    family_core,
    is_near_core,
    hash_partition_id,
    search_groups,
    set_weight,
)
from tallymill.operators.components import connected_components
from tallymill.operators.rows import union_tables
from tallymill.operators.skew import (
    anti_join_keys,
    join_dimension,
    semi_join_keys,
    salted_join,
)
from tallymill.workspace import scratch_folder

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# `search_groups` with all arguments bound except the members and probes.
_Search = Callable[[DataFrame, DataFrame], DataFrame]


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    count_links: bool = True,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return each document's `row_key`, `doc_id`, `n_shingles`, `component_id`, `is_first` and, optionally, `n_links`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct n-grams of
    `width` words, or a single shingle of all its words if there are fewer. Two documents are linked if their sets have
    at least the given Jaccard `similarity`. `component_id` is the minimum `doc_id` in the connected component, and
    `is_first` flags that row.

    Large clusters of near-duplicates are not compared pairwise. Sets so close to their common core that any two must
    be linked are only counted. Without `count_links`, sets already known to be connected are not compared.

    Null texts and texts without words have no links. Duplicate rows are linked like other copies and get identical
    results. Null ids sort last, ties are broken by `row_key`, other columns are dropped, and empty input gives no rows.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.select(row_key(docs).alias("row_key"), "doc_id", "text")
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        shingle_order = ShingleOrder.of(texts, width, folder)
        with_signatures = with_struct_fields(texts, signature(shingle_order, threshold))
        rows = stored(
            with_signatures.drop("text").withColumn(
                "node", monotonically_increasing_id()
            ),
            folder,
        )
        nodes = stored(_distinct_sets(rows), folder)
        probes = _find_probes(
            semi_join_keys(rows.select("node", "size", "prefix"), nodes.select("node")),
            threshold,
            folder,
        )

        shared_shingles = stored(
            extract_shared_shingles(
                _candidate_texts(texts, rows, nodes, probes, folder), shingle_order
            ),
            folder,
        )
        equivalent_nodes = stored(
            _find_equivalent_nodes(shared_shingles, threshold), folder
        )
        shingle_sets = join_dimension(
            shared_shingles, equivalent_nodes, ["node"], "left"
        ).select(
            "node", "size", coalesce("twin_copies", "copies").alias("copies"), "codes"
        )
        probes = anti_join_keys(
            probes.drop("private"),
            equivalent_nodes.where("node <> stand_in").select("node"),
        )
        probes = _mark_leaders(stored(probes, folder), group_tokens, folder)

        search = partial(
            search_groups,
            shingle_sets,
            threshold=threshold,
            group_tokens=group_tokens,
            folder=folder,
        )
        nodes = join_dimension(nodes, equivalent_nodes, ["node"], "left").withColumn(
            "stand_in", coalesce("stand_in", "node")
        )
        if count_links:
            links = _count_links(probes, shingle_sets, search, threshold, folder)
            nodes, components = _with_link_counts(nodes, links), connected_components(
                links.select("node", "other")
            )
        else:
            components = _compute_components(probes, search, folder)
        return stored(_assign_component_ids(rows, nodes, components, folder))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the lowest-id row of each `cluster_near_duplicates` cluster, unchanged. Texts without words are all kept."""
    clusters = cluster_near_duplicates(
        docs, width, similarity, count_links=False
    ).where(col("n_shingles") > 0)
    return replicate_documents(docs, clusters, F.max(col("is_first").cast("long")))


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its row count (`copies`) and `first` row."""
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    return (
        rows.where(col("size") > 0)
        .groupBy("set_key")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )


def _find_probes(prefixes: DataFrame, threshold: Fraction, folder: str) -> DataFrame:
    """Return the `family` of each candidate `node`, flagged `is_member`, and the other families that it must probe.

    Every node with a very frequent shingle picks that shingle, or a more frequent one, as its family key. A shingle
    therefore occurs in few families, regardless of its document frequency. For each pair of families, members of the
    one that sorts lower probe the other. The shingles before a member's first shared one are `private`: they cannot
    occur in any set that it is linked with.
    """
    size = col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap_ratio = threshold * prefix_margin(threshold)
    has_min_overlap = col("count") > floor_divide(
        size * min_overlap_ratio.numerator, min_overlap_ratio.denominator
    )

    postings = prefixes.select(
        "node", "size", posexplode("prefix").alias("place", "code")
    )
    shared_counts = (
        postings.groupBy("code")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    members = (
        salted_join(postings, shared_counts, ["code"])
        .groupBy("node", "size")
        .agg(
            F.max(struct("holders", "code")).alias("choice"),
            F.min("place").alias("private"),
            collect_list("code").alias("codes"),
            count("*").alias("count"),
        )
    )
    members = stored(members.where(has_min_overlap), folder)
    postings = members.select("node", "size", "choice", explode("codes").alias("code"))
    size_bounds = F.min(size).alias("smallest"), F.max(size).alias("largest")
    matrix = stored(
        postings.groupBy("code", col("choice").alias("target")).agg(*size_bounds),
        folder,
    )

    passes_size_filter = (denominator * col("largest") >= numerator * size) & (
        denominator * size >= numerator * col("smallest")
    )
    overlaps = (
        salted_join(postings, matrix, ["code"])
        .where((col("choice") < col("target")) & passes_size_filter)
        .groupBy("node", "size", col("target.code").alias("family"))
        .count()
    )
    member_probes = members.withColumns(
        {"family": col("choice.code"), "is_member": lit(True)}
    )
    probes = union_tables(
        [
            member_probes,
            overlaps.where(has_min_overlap).withColumn("is_member", lit(False)),
        ]
    )
    return stored(
        probes.select("node", "size", "family", "is_member", "private"), folder
    )


def _candidate_texts(
    texts: DataFrame, rows: DataFrame, nodes: DataFrame, probes: DataFrame, folder: str
) -> DataFrame:
    """Return one text per candidate node. Recomputing their shingles is far cheaper than materializing every set."""
    candidates = join_dimension(nodes, probes.where("is_member"), ["node"])
    candidate_rows = stored(
        candidates.select("first.row_key", "node", "copies", "size", "private"), folder
    )
    matched_texts = join_dimension(texts, candidate_rows, ["row_key"], sample_from=rows)
    return matched_texts.drop("row_key", "doc_id").dropDuplicates(["node"])


def _find_equivalent_nodes(
    shared_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each `node` that shares an equivalence class with other nodes.

    `stand_in` is the class representative, `twin_copies` is its total row count, and `twins_link` indicates whether
    its nodes are linked with each other.
    """
    class_keys = ["part_key", "size", "private"]
    classes = shared_shingles.groupBy(*class_keys).agg(
        F.min("node").alias("stand_in"), F.sum("copies").alias("twin_copies")
    )
    overlap = col("size") - col("private")
    union = col("size") + col("private")
    meets_threshold = (
        threshold.denominator * overlap >= threshold.numerator * union
    ).alias("twins_link")
    equivalent_nodes = salted_join(
        shared_shingles.drop("codes"), classes, class_keys
    ).where(col("twin_copies") > col("copies"))
    return equivalent_nodes.select("node", "stand_in", "twin_copies", meets_threshold)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return join_dimension(rows, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _mark_leaders(probes: DataFrame, group_tokens: int, folder: str) -> DataFrame:
    """Flag families that exceed one group as `is_large`, and one group's worth of members per family as `leads`."""
    num_groups = ceil(F.sum(set_weight()) / group_tokens).alias("parts")
    large_families = stored(
        probes.where("is_member")
        .groupBy("family")
        .agg(num_groups)
        .where(col("parts") > 1),
        folder,
    )
    is_leader = col("is_member") & (zeroifnull(hash_partition_id("parts", 0)) == 0)
    joined = join_dimension(probes, large_families, ["family"], "left")
    return joined.select(
        *probes.columns, isnotnull("parts").alias("is_large"), is_leader.alias("leads")
    )


def _exclude_settled_pairs(probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members and probes for a search that skips pairs of two `settled` nodes within each family.

    Settled members move to a separate family. They do not need to probe, since the other members probe them.
    """
    members = probes.where("is_member").withColumn(
        "family", xxhash64("family", "settled")
    )
    is_member = col("is_member")
    to_settled = col("to_settled")
    return members, (
        probes.withColumn("to_settled", explode(lit([False, True])))
        .where(~(col("settled") & (is_member | to_settled)))
        .withColumns(
            {
                "family": xxhash64("family", to_settled),
                "is_member": is_member & ~to_settled,
            }
        )
    )


def _count_links(
    probes: DataFrame,
    shingle_sets: DataFrame,
    search: _Search,
    threshold: Fraction,
    folder: str,
) -> DataFrame:
    """Return all links in `search_groups` format. Links among sets near a large family's core are counted in bulk."""
    large_family_probes = probes.where("is_large")
    if large_family_probes.isEmpty():
        return search(probes.where("is_member"), probes)
    probe_sets = join_dimension(
        shingle_sets, large_family_probes.drop("size"), ["node"]
    )
    cores = stored(
        probe_sets.where("leads").groupBy("family").agg(family_core().alias("core")),
        folder,
    )
    near_core = salted_join(
        probe_sets, cores, ["family"], sample_from=large_family_probes
    ).where(is_near_core(threshold))
    near_core = stored(
        near_core.select("node", "family", "is_member", "copies"), folder
    )
    is_member = col("is_member")
    copies = col("copies")
    cliques = near_core.groupBy("family").agg(
        F.min(when(is_member, col("node"))).alias("other"),
        F.sum(when(is_member, copies)).alias("members"),
        F.sum(copies).alias("all"),
    )
    link_count = when(is_member, col("all") - copies).otherwise(col("members"))
    clique_links = salted_join(near_core, cliques, ["family"]).select(
        "node", "other", link_count
    )
    settled_nodes = near_core.select("node", "family", lit(True).alias("settled"))
    probes = stored(
        join_dimension(probes, settled_nodes, ["node", "family"], "left").fillna(
            False, "settled"
        ),
        folder,
    )
    return search(*_exclude_settled_pairs(probes)).union(clique_links)


def _compute_components(probes: DataFrame, search: _Search, folder: str) -> DataFrame:
    """Compute connected components without counting links.

    The first pass probes only the leaders of each family, which usually merges most of a large family into one main
    component. A second pass covers all remaining pairs except those within that component.
    """
    leader_links = search(
        probes.where("leads"), probes.withColumn("is_member", col("leads"))
    )
    components = connected_components(leader_links.select("node", "other"))
    non_leaders = probes.where(col("is_large") & ~col("leads"))
    if non_leaders.isEmpty():
        return components

    non_leaders = stored(_with_component(non_leaders, components), folder)
    component_sizes = (
        non_leaders.where("is_member").groupBy("family", "component").count()
    )
    main_components = stored(
        component_sizes.groupBy("family").agg(
            max_by("component", "count").alias("main")
        ),
        folder,
    )
    non_leaders = join_dimension(non_leaders, main_components, ["family"]).withColumn(
        "settled", col("component") == col("main")
    )
    members, remaining_probes = _exclude_settled_pairs(non_leaders)
    if remaining_probes.isEmpty():
        return components
    new_links = search(members, remaining_probes).select("node", "other").dropna()
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _with_link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy(col("node").alias("stand_in")).agg(
        F.sum("links").alias("links")
    )
    clique_size = coalesce(when(col("twins_link"), col("twin_copies")), "copies")
    return salted_join(nodes, link_counts, ["stand_in"], "left").withColumn(
        "n_links", zeroifnull("links") + clique_size - 1
    )


def _assign_component_ids(
    rows: DataFrame, nodes: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    """Label each row with its component id.

    Equivalent nodes share a component if they are linked with each other or if their representative has any link.
    """
    linked_nodes = components.select(
        explode(array("node", "component")).alias("stand_in"), "component"
    ).distinct()
    component = coalesce("component", when(col("twins_link"), col("stand_in")), "node")
    nodes = stored(
        salted_join(nodes, linked_nodes, ["stand_in"], "left").withColumn(
            "component", component
        ),
        folder,
    )
    first_rows = nodes.groupBy("component").agg(F.min("first").alias("first"))
    count_columns = [name for name in nodes.columns if name == "n_links"]
    labels = salted_join(nodes.drop("first"), first_rows, ["component"]).select(
        "set_key", "first", *count_columns
    )
    has_no_shingles = col("size") == 0
    return salted_join(rows.drop("prefix"), labels, ["set_key"], "left").select(
        "row_key",
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_no_shingles, col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("component_id"),
        (has_no_shingles | (col("row_key") == col("first.row_key"))).alias("is_first"),
        *(zeroifnull(name).alias(name) for name in count_columns),
    )
