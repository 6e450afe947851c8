"""Pages that are often linked together.

A source with n links supports n²/2 pairs of pages. Those of a list that fits in one block are counted in packed
form, with pages numbered in the order of their names. That settles every pair unless both pages are on *huge* lists,
whose pairs would cost more than all the rest. So the links to such pages are taken apart, and among them only
short lists have their pairs formed and counted. A page instead carries its *profile*, the long lists that
name it, and what two pages share among those lists is the intersection of their profiles. The exception is a
*popular* page, whose profile would be too long: it is paired up in long lists too.

Partners that share long lists alone meet in the shortest of them, where tasks compare blocks of pages and give
out just the best few. Two things keep a very long list from needing all pairs of its blocks:

- Only the *tail* of a profile matters there, that is the lists which are at least as long. The longer a list is,
  the fewer tails its pages can have, and a few *delegates* stand for all pages with the same one.
- Each page first gets a *bar* from its cheap partners, and looks only into blocks that could beat it.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.functions.ranks import ranking_sort_order
from linkvox.operators.links.indexed_graph import IndexedGraph
from linkvox.operators.links.pair_counts import find_frequent_pairs
from linkvox.operators.ordering import top_rows, with_position
from linkvox.operators.skew import lookup
from linkvox.session import default_task_count
from linkvox.storage.workspace import checkpoint, store, store_measuring

MIN_SHARED = 2
SHORT_LIST_LINKS = 32
PROFILE_LISTS = 128
BLOCK_MEMBERS = 512
BLOCK_DELEGATES = 2048
LISTS_AT_ONCE = 2048
LINKS_PER_TASK = 2_000_000


def find_cocited_pages(graph: IndexedGraph, count: int = 5) -> DataFrame:
    """`(page, position, related, shared)`: each page's `count` partners with the most sources in common.

    Partners share at least two sources. The result is exact; no source or partner is left out.
    """
    on_huge_lists = graph.links.limit(0)
    links = graph.links.select("src", "dst")
    if has_huge_lists := graph.max_out_degree > BLOCK_DELEGATES:
        huge = graph.nodes.filter(F.col("out_degree") > BLOCK_DELEGATES).select(
            F.col("id").alias("src")
        )
        on_huge_lists = lookup(links, huge, "src")
        links = lookup(links, huge, "src", "left_anti")
    pages = _number_pages(graph, on_huge_lists)
    partners = _symmetrize_pairs(_count_unmarked_pairs(graph, links, pages))
    if has_huge_lists:
        partners = partners.union(
            _top_partners_by_profile(_marked_subgraph(graph, pages), count).select(
                partners.columns
            )
        )

    best = checkpoint(
        top_rows(
            partners, ranking_sort_order("shared", "partner"), count, within=["id"]
        )
    )
    names = pages.select("number", "page")
    named = lookup(best, names.toDF("partner", "related"), "partner")
    return named.join(names.toDF("id", "page").hint("merge"), "id").select(
        "page", "position", "related", "shared"
    )


def _number_pages(graph: IndexedGraph, links: DataFrame) -> DataFrame:
    """`(id, page, number, is_marked)`: all pages numbered in the order of names, with the targets of `links` marked."""
    marked = links.select(
        F.col("dst").alias("id"), F.lit(True).alias("is_marked")
    ).distinct()
    return checkpoint(
        with_position(graph.named(marked).fillna(False), ["page"], name="number")
    )


def _count_unmarked_pairs(
    graph: IndexedGraph, links: DataFrame, pages: DataFrame
) -> DataFrame:
    """`(low, high, shared)` by number for the partners that are not both marked, from the `links` of no huge list."""
    member = 2 * F.col("number") + F.col("is_marked").cast("long")
    members = lookup(
        links, pages.select(F.col("id").alias("dst"), member.alias("member")), "dst"
    )
    tasks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(graph.link_count / LINKS_PER_TASK),
    )
    by_source = members.select("src", "member").repartition(tasks, "src").groupBy("src")
    lists = by_source.agg(F.sort_array(F.collect_list("member")).alias("members")).drop(
        "src"
    )
    degree = F.col("out_degree")
    pair_count = (
        graph.nodes.filter(degree <= BLOCK_DELEGATES)
        .agg(F.sum(degree * (degree - 1)))
        .first()[0]
        or 0
    )
    return find_frequent_pairs(lists, graph.node_count + 1, pair_count // 2, MIN_SHARED)


def _marked_subgraph(graph: IndexedGraph, pages: DataFrame) -> IndexedGraph:
    """The marked `pages`, with their numbers as ids, and the links to them."""
    marked = store(pages.filter("is_marked"))
    links = lookup(
        graph.links, marked.select(F.col("id").alias("dst"), "number"), "dst"
    )
    nodes = marked.select(F.col("number").alias("id"), "page")
    return replace(
        graph,
        nodes=nodes,
        links=store(links.select("src", F.col("number").alias("dst"))),
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("id", "partner"), "shared"
    )


def _top_partners_by_profile(graph: IndexedGraph, count: int) -> DataFrame:
    """`id`, `partner` and `shared` for each page's `count` best partners, without forming the pairs of long lists."""
    entries = build_list_entries(graph)
    profiles = build_page_profiles(entries)
    pairs = formed_pairs(entries, profiles).groupBy("low", "high")
    counted = pairs.agg(
        (F.sum("weight") + F.max("in_profiles")).alias("shared")
    ).filter(F.col("shared") >= MIN_SHARED)
    partners = _symmetrize_pairs(counted)

    tails = _build_profile_suffixes(graph, profiles)
    delegates = top_rows(tails, [F.desc("page")], count + 1, within=["kind"])
    delegates, measured = store_measuring(
        delegates, longest=F.max(F.col("tail")[0]["size"])
    )
    if (measured["longest"] or 0) > BLOCK_DELEGATES:
        blocks = delegates.groupBy("list").agg(
            F.ceil(F.count("*") / BLOCK_DELEGATES).alias("blocks")
        )
        delegates = lookup(delegates, blocks, "list")
    else:
        delegates = delegates.withColumn("blocks", F.lit(1))
    best = _select_top_partners(
        graph,
        partners.union(
            _partners_in(_initial_comparison_groups(delegates), tails, count)
        ),
        count,
    )
    if not (crowded := delegates.filter("blocks > 1")).isEmpty():
        best = store(best)
        further = _partners_in(
            _pruned_comparison_groups(
                crowded, _compute_pruning_thresholds(tails, best, count)
            ),
            tails,
            count,
        )
        best = _select_top_partners(
            graph, best.select(partners.columns).union(further), count
        )
    return best


def build_list_entries(graph: IndexedGraph) -> DataFrame:
    """`(list, size, weight, id)`: the targets that can have a partner, where `weight` sources have the same ones."""
    loners = (
        graph.links.groupBy("dst")
        .count()
        .filter(F.col("count") < MIN_SHARED)
        .select("dst")
    )
    links = lookup(graph.links, loners, "dst", "left_anti")
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(half), "dst")) for half in range(2)))
    sources = (
        links.groupBy("src")
        .agg(F.count("*").alias("size"), digest.alias("digest"))
        .filter("size > 1")
    )
    lists = sources.groupBy("size", "digest").agg(
        F.min("src").alias("src"), F.count("*").alias("weight")
    )
    return store(
        lookup(links, lists.drop("digest"), "src").selectExpr(
            "src AS list", "size", "weight", "dst AS id"
        )
    )


def build_page_profiles(entries: DataFrame) -> DataFrame:
    """`(id, profile)` for the pages on long lists: those lists with their weights, or null for a popular page."""
    on_long_lists = entries.filter(F.col("size") > SHORT_LIST_LINKS)
    first_few = top_rows(on_long_lists, ["list"], PROFILE_LISTS + 1, within=["id"])
    profile = F.when(
        F.count("*") <= PROFILE_LISTS,
        F.sort_array(F.collect_list(F.struct("size", "list", "weight"))),
    )
    return store(first_few.groupBy("id").agg(profile.alias("profile")))


def formed_pairs(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """`(low, high, weight, in_profiles)` for two pages on a short list, or on a long one if either is popular.

    These rows are the bulk of the work, so they are kept within generated code. A profile comes as one array of
    lists for each binary digit of the weights, and with a `mask` that shows most pairs to have no list in common.
    """
    digits = range(
        (
            profiles.agg(F.max(F.array_max("profile.weight"))).first()[0] or 1
        ).bit_length()
    )
    marked = profiles.select(
        "id",
        F.isnull("profile").alias("is_popular"),
        F.array(
            *(
                F.expr(f"filter(profile, it -> bit_get(it.weight, {at}) = 1).list")
                for at in digits
            )
        ).alias("lists"),
        F.expr(
            "aggregate(profile.list, 0L, (mask, list) -> mask | shiftleft(1L, int(list % 64))) AS mask"
        ),
    )
    leads = (F.col("size") <= SHORT_LIST_LINKS) | F.col("is_popular").eqNullSafe(True)
    members = lookup(entries, marked, "id", "left").withColumns(
        {"blocks": _block_count(F.col("size")), "leads": leads}
    )
    one = F.struct("id", "lists", "mask").alias("one")
    leaders = members.filter("leads").select(
        "list", _explode_blocks().alias("block"), one
    )
    dealt = members.withColumn("block", _assign_block()).repartition(
        default_task_count(entries.sparkSession), "list", "block"
    )
    pairs = dealt.join(leaders.hint("merge"), ["list", "block"]).filter(
        "one.id < id OR NOT leads"
    )
    common = sum(
        F.expr(f"size(array_intersect(one.lists[{at}], lists[{at}])) * {1 << at}L")
        for at in digits
    )
    in_profiles = (
        F.when(F.expr("(one.mask & mask) != 0"), common)
        .otherwise(0)
        .alias("in_profiles")
    )
    ends = [
        F.least("one.id", "id").alias("low"),
        F.greatest("one.id", "id").alias("high"),
    ]
    return pairs.select(*ends, "weight", in_profiles)


def _select_top_partners(
    graph: IndexedGraph, partners: DataFrame, count: int
) -> DataFrame:
    """The best of `partners(id, partner, shared)`. Of several counts for one partner, the highest is the full one."""
    partners = partners.groupBy("id", "partner").agg(F.max("shared").alias("shared"))
    names = graph.nodes.select(
        F.col("id").alias("partner"), F.col("page").alias("related")
    )
    named = lookup(
        partners,
        names,
        "partner",
        skewed_like=graph.links.select(F.col("dst").alias("partner")),
    )
    return top_rows(
        named, ranking_sort_order("shared", "related"), count, within=["id"]
    )


def _build_profile_suffixes(graph: IndexedGraph, profiles: DataFrame) -> DataFrame:
    """`(id, page, list, tail, kind, reach)` for each page and long list. Equal tails are of one `kind`.

    The `reach` of a tail is the most that it can share with another.
    """
    places = graph.nodes.join(profiles, "id").select(
        "*", F.posexplode("profile.list").alias("place", "list")
    )
    tails = places.select(
        "id",
        "page",
        "list",
        F.slice("profile", F.col("place") + 1, F.size("profile")).alias("tail"),
    )
    facts = {
        "kind": F.unhex(F.md5(F.col("tail.list").cast("string"))),
        "reach": _profile_weight(F.col("tail")),
    }
    return tails.withColumns(facts).filter(F.col("reach") >= MIN_SHARED)


def _initial_comparison_groups(delegates: DataFrame) -> DataFrame:
    """A meeting for each block of a list. All its delegates are on offer, and the first of each kind seeks."""
    roles = {
        "meeting": F.array("list", _assign_block()),
        "seeks": F.col("position") == 1,
        "offers": F.lit(True),
    }
    return delegates.withColumns(roles)


def _compute_pruning_thresholds(
    tails: DataFrame, best: DataFrame, count: int
) -> DataFrame:
    """`(kind, bar)`: the count and name that a partner must beat to be among the `best` of any page of the kind."""
    last_places = best.filter(F.col("position") == count).select(
        "id", "shared", "related"
    )
    bar = F.struct(
        F.coalesce("shared", F.lit(0)).alias("shared"),
        F.coalesce("related", F.lit("")).alias("page"),
    )
    return (
        tails.select("id", "kind")
        .join(last_places, "id", "left")
        .groupBy("kind")
        .agg(F.min(bar).alias("bar"))
    )


def _pruned_comparison_groups(delegates: DataFrame, bars: DataFrame) -> DataFrame:
    """Meetings of each block of a list, now in the order of names, with the kinds whose bar it could beat."""
    ordered = with_position(
        delegates.drop("blocks"), [F.desc("page")], within=["list"], name="place"
    )
    offers = store(
        ordered.withColumn("block", F.floor((F.col("place") - 1) / BLOCK_DELEGATES))
    )
    blocks = offers.groupBy("list", "block").agg(
        F.max("reach").alias("top_reach"), F.max("page").alias("top_page")
    )
    at_best = F.struct(
        F.least("reach", "top_reach").alias("shared"), F.col("top_page").alias("page")
    )
    seekers = store(
        offers.filter("position = 1")
        .drop("block")
        .join(bars, "kind")
        .filter("reach >= bar.shared")
    )
    visits = lookup(seekers, blocks, "list").filter(at_best > F.col("bar"))

    parties = store(
        visits.groupBy("list", "block").agg(
            F.ceil(F.count("*") / BLOCK_DELEGATES).alias("blocks")
        )
    )
    guests = lookup(visits, parties, ["list", "block"]).withColumns(
        {"party": _assign_block(), "seeks": F.lit(True)}
    )
    hosts = lookup(offers, parties, ["list", "block"]).withColumns(
        {"party": _explode_blocks(), "seeks": F.lit(False)}
    )
    roles = {"meeting": F.array("list", "block", "party"), "offers": ~F.col("seeks")}
    return hosts.union(guests.select(hosts.columns)).withColumns(roles)


def _partners_in(meetings: DataFrame, tails: DataFrame, count: int) -> DataFrame:
    """`(id, partner, shared)` for each page's best partners by their tails, as far as they come to the `meetings`.

    The best `count` + 1 of a kind suffice, one of them perhaps the page itself. Any other partner is beaten
    `count` times, unless it also shares a shorter list, and then it is found there.
    """
    members = meetings.select(
        "meeting", "seeks", "offers", "kind", "id", "page", "tail.list", "tail.weight"
    )
    met = members.repartition(
        default_task_count(tails.sparkSession), "meeting"
    ).groupBy("meeting")
    schema = "kind binary, partner long, page string, shared long"
    found = met.applyInArrow(
        lambda meeting: _top_partners_in_group(meeting, count + 1), schema
    )
    best = top_rows(found, ranking_sort_order("shared"), count + 1, within=["kind"])
    partners = lookup(
        tails.select("id", "kind"), best.select("kind", "partner", "shared"), "kind"
    )
    return partners.filter(F.col("id") != F.col("partner")).select(
        "id", "partner", "shared"
    )


def _top_partners_in_group(members: pa.Table, count: int) -> pa.Table:
    """For each member that seeks, the `count` on offer that share the most with it."""
    members = members.sort_by([("page", "descending")]).combine_chunks()
    seekers, offers = (
        np.flatnonzero(members[role].to_numpy()) for role in ("seeks", "offers")
    )
    tails = members["list"].chunk(0)
    weight = members["weight"].chunk(0).flatten().to_numpy()
    member = tails.value_parent_indices().to_numpy()
    lists, column = np.unique(tails.flatten().to_numpy(), return_inverse=True)
    shared = np.zeros((len(seekers), len(offers)))
    for start in range(0, len(lists), LISTS_AT_ONCE):
        weights = np.zeros((members.num_rows, min(LISTS_AT_ONCE, len(lists) - start)))
        some = (column >= start) & (column < start + LISTS_AT_ONCE)
        weights[member[some], column[some] - start] = weight[some]
        shared += np.sign(weights[seekers]) @ weights[offers].T

    demerit = np.arange(len(offers)) - shared * len(offers)
    best = np.argpartition(demerit, min(count, len(offers)) - 1, axis=1)[:, :count]
    row, place = np.nonzero(np.take_along_axis(shared, best, axis=1) >= MIN_SHARED)
    partners = members.select(["id", "page"]).take(offers[best[row, place]])
    counts = shared[row, best[row, place]]
    kinds = members["kind"].take(seekers[row])
    return pa.table(
        [kinds, *partners.columns, counts.astype(np.int64)],
        ["kind", "partner", "page", "shared"],
    )


def _profile_weight(profile: Column) -> Column:
    return F.aggregate(
        profile["weight"], F.lit(0).cast("long"), lambda total, weight: total + weight
    )


def _block_count(members: Column) -> Column:
    return F.ceil(members / BLOCK_MEMBERS)


def _assign_block() -> Column:
    return F.pmod(F.xxhash64("id"), "blocks")


def _explode_blocks() -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
