"""Lineage: reachability, impact and coverage over the table lineage graph.

The lineage graph is ``lineage_edges`` as a directed graph on asset ids.
Repeated edges count once, cycles are allowed, and paths may pass through any
vertex, deleted or not in the catalog.

Reachability is one multi-source breadth-first search written as a DataFrame
loop (:func:`reach`).  The state is a set of ``(root, node)`` pairs; every
level joins the frontier to the edges, removes pairs already seen with an
anti-join and cuts the lineage with a reliable checkpoint in the shared
checkpoint folder.  Only the emptiness of the new frontier reaches the
driver.  All roots advance together, so the number of Spark jobs is the graph
depth, not the number of roots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.names import name_key
from tidewatch.functions.sizing import block_join, union_sizes
from tidewatch.operators.incidents import open_incident_ids, open_table_events, touched_assets
from tidewatch.plans.latest import current_objects
from tidewatch.session import checkpoint_root

REPORT_TYPE_PREFIX = "bi-"
TABLE_TYPES = ("TABLE", "EXTERNAL")
BI_REPORT_TYPES = ("bi-dashboard", "bi-explore", "bi-view", "bi-look")

# Compact the visited set into one checkpoint after this many levels, so the
# anti-join reads a bounded number of files.
_COMPACT_EVERY = 8


def graph_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src_id, dst_id) pairs: repeated edges count once."""
    return edges.select("src_id", "dst_id").distinct()


def is_report(col: str = "table_type"):
    return F.col(col).startswith(REPORT_TYPE_PREFIX)


def reach(edges: DataFrame, seeds: DataFrame, *, upstream: bool = False,
          max_levels: int | None = None) -> DataFrame:
    """Multi-source BFS.

    ``seeds`` has columns ``root`` and ``node`` (the start vertex of that
    root).  Returns ``(root, node, depth)`` with the shortest depth of every
    vertex reachable from the root's start by 1..``max_levels`` edges (all
    depths when ``max_levels`` is None), plus the start itself at depth 0.
    Edges are followed backwards when ``upstream``.
    """
    spark = seeds.sparkSession
    checkpoint_root(spark)
    src, dst = ("dst_id", "src_id") if upstream else ("src_id", "dst_id")
    step_edges = (graph_edges(edges)
                  .select(F.col(src).alias("_from"), F.col(dst).alias("_to"))
                  .checkpoint())
    start = (seeds.select("root", "node").distinct()
             .withColumn("depth", F.lit(0)).checkpoint())
    compacted = start
    recent: list[DataFrame] = []
    frontier = start
    level = 0
    while max_levels is None or level < max_levels:
        level += 1
        seen = compacted.select("root", "node")
        for part in recent:
            seen = seen.unionByName(part.select("root", "node"))
        step = (frontier.join(step_edges, frontier["node"] == step_edges["_from"])
                .select("root", F.col("_to").alias("node"))
                .distinct()
                .join(seen, ["root", "node"], "left_anti")
                .withColumn("depth", F.lit(level))
                .checkpoint())
        if step.isEmpty():
            break
        recent.append(step)
        frontier = step
        if len(recent) >= _COMPACT_EVERY:
            merged = compacted
            for part in recent:
                merged = merged.unionByName(part)
            compacted = merged.checkpoint()
            recent = []
    out = compacted
    for part in recent:
        out = out.unionByName(part)
    return out


def downstream_assets(assets: DataFrame, edges: DataFrame,
                      names: list[str] | tuple[str, ...] = ("dim_calendar",)) -> DataFrame:
    """Every vertex reachable by one or more edges from each catalog asset
    (deleted or not) whose table_name matches one of ``names`` (trimmed,
    case-blind).  The root itself is excluded even on a cycle."""
    wanted = [n.strip().lower() for n in names]
    roots = (assets.where(name_key("table_name").isin(wanted))
             .select(F.col("asset_id").alias("root"), F.col("asset_id").alias("node")))
    r = reach(edges, roots).where(F.col("depth") > 0)
    ids = assets.select(F.col("asset_id").alias("node"), "full_table_id")
    return (r.join(ids, "node", "left")
            .select(F.col("root").alias("root_id"), F.col("node").alias("asset_id"),
                    "full_table_id", F.col("depth").cast("int").alias("depth")))


def report_upstream_tables(assets: DataFrame, edges: DataFrame) -> DataFrame:
    """Per live report, every TABLE or EXTERNAL asset (deleted included) with a
    path of one or more edges to it, at the shortest distance."""
    reports = (assets.where(is_report() & ~F.col("is_deleted"))
               .select(F.col("asset_id").alias("root"), F.col("asset_id").alias("node")))
    r = reach(edges, reports, upstream=True).where(F.col("depth") > 0)
    tables = (assets.where(F.col("table_type").isin(*TABLE_TYPES))
              .select(F.col("asset_id").alias("node"), "full_table_id"))
    return (r.join(tables, "node")
            .select(F.col("root").alias("report_id"), F.col("node").alias("table_id"),
                    "full_table_id", F.col("depth").cast("int").alias("depth")))


def reports_by_schema(assets: DataFrame, edges: DataFrame, dataset: str = "staging",
                      report_types=BI_REPORT_TYPES) -> DataFrame:
    """Distinct live reports of ``report_types`` reachable by one or more edges
    from any asset of ``dataset`` (case-blind).  One search for all seeds."""
    seeds = (assets.where(F.lower("dataset") == dataset.lower())
             .select(F.lit(0).alias("root"), F.col("asset_id").alias("node")))
    r = reach(edges, seeds)
    # A seed is only a result when some path of >= 1 edge reaches it; the
    # search marks seeds depth 0, so reached seeds need one more hop check.
    reached_beyond = r.where(F.col("depth") > 0).select("node")
    seed_hits = _seeds_reached_from_seeds(edges, r)
    hit = reached_beyond.unionByName(seed_hits).distinct()
    reports = (assets.where(~F.col("is_deleted") & F.col("table_type").isin(*report_types))
               .select(F.col("asset_id").alias("node"), "full_table_id", "table_type"))
    return (reports.join(hit, "node", "left_semi")
            .select(F.col("node").alias("report_id"), "full_table_id", "table_type"))


def _seeds_reached_from_seeds(edges: DataFrame, r: DataFrame) -> DataFrame:
    """Depth-0 vertices with an incoming edge from any visited vertex: they are
    reachable by one or more edges from some seed."""
    visited = r.select(F.col("node").alias("src_id"))
    seeds = r.where(F.col("depth") == 0).select(F.col("node").alias("dst_id"))
    e = graph_edges(edges)
    return (e.join(visited, "src_id", "left_semi")
            .join(seeds, "dst_id", "left_semi")
            .select(F.col("dst_id").alias("node")))


def edges_between(edges: DataFrame, sources: DataFrame, targets: DataFrame) -> DataFrame:
    """The edges on paths from any of the ``sources`` to any of the ``targets``
    (each with a column ``node``).

    Two searches without roots find them, so a search by root that follows
    builds no pair for a vertex that leads nowhere of interest.
    """
    def search(nodes: DataFrame, upstream: bool) -> DataFrame:
        return reach(edges, nodes.select(F.lit(0).alias("root"), "node"), upstream=upstream).select("node")

    forward, backward = search(sources, False), search(targets, True)
    return (graph_edges(edges).join(forward.withColumnRenamed("node", "src_id"), "src_id", "left_semi")
            .join(backward.withColumnRenamed("node", "dst_id"), "dst_id", "left_semi").select("src_id", "dst_id"))


def _table_keys(assets: DataFrame) -> DataFrame:
    return (assets.where(F.col("table_type").isin(*TABLE_TYPES))
            .select(F.col("asset_id").alias("table_id"),
                    name_key("full_table_id").alias("table_key")))


def incidents_upstream_of_reports(assets: DataFrame, edges: DataFrame,
                                  events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open incident events on tables upstream of each live report.

    The search starts from the tables named by open incidents -- the smaller
    side -- and walks downstream to reports.  Returns ``(matches, flags)``:
    one row per (report, matching event, table), and one row per live report
    with ``affected`` and its count of distinct open incidents.  A busy table
    upstream of many reports gives its events times its reports in matches, so
    these are joined in blocks, and incidents are counted without them.
    """
    ev = open_table_events(events).select("incident_id", "event_id", "incident_type",
                                          "sub_type", "table_key")
    hits = ev.join(_table_keys(assets), "table_key").drop("table_key")
    seeds = hits.select(F.col("table_id").alias("root"), F.col("table_id").alias("node"))
    reports = (assets.where(is_report() & ~F.col("is_deleted"))
               .select(F.col("asset_id").alias("report_id"),
                       F.col("full_table_id").alias("report_full_table_id")))
    r = reach(edges_between(edges, seeds, reports.select(F.col("report_id").alias("node"))),
              seeds).where(F.col("depth") > 0)
    pairs = (r.select(F.col("root").alias("table_id"), F.col("node").alias("report_id"))
             .join(reports, "report_id"))
    matches = block_join(pairs, hits, "table_id").select(
        "report_id", "report_full_table_id", "table_id", "incident_id", "event_id",
        "incident_type", "sub_type")
    counts = union_sizes(pairs.select(F.col("report_id").alias("group"), F.col("table_id").alias("part")),
                         hits.select(F.col("table_id").alias("part"), F.col("incident_id").alias("member"))
                         ).select(F.col("group").alias("report_id"), F.col("size").alias("open_incidents"))
    flags = (reports.join(counts, "report_id", "left")
             .select("report_id", "report_full_table_id",
                     F.col("open_incidents").isNotNull().alias("affected"),
                     F.coalesce("open_incidents", F.lit(0)).alias("open_incidents")))
    return matches, flags


def incident_blast_radius(assets: DataFrame, edges: DataFrame, events: DataFrame) -> DataFrame:
    """Per open incident: touched catalog assets and distinct live reports
    reachable by one or more edges from any of them.  The search runs once
    per touched asset, shared by every incident that touches it; reports of a
    busy asset are not listed again for each of its incidents."""
    open_ids = open_incident_ids(events)
    tev = (events.where(F.col("event_kind") == "table_event")
           .join(open_ids, "incident_id", "left_semi"))
    first_time = tev.groupBy("incident_id").agg(F.min("event_time").alias("first_event_time"))
    keys = assets.select("asset_id", name_key("full_table_id").alias("table_key"))
    touched = (tev.select("incident_id", name_key("table_name").alias("table_key"))
               .join(keys, "table_key").select("incident_id", "asset_id").distinct())
    seeds = touched.select(F.col("asset_id").alias("root"), F.col("asset_id").alias("node")).distinct()
    live_reports = assets.where(is_report() & ~F.col("is_deleted")).select(F.col("asset_id").alias("node"))
    r = reach(edges_between(edges, seeds, live_reports), seeds).where(F.col("depth") > 0)
    hit = r.join(live_reports, "node", "left_semi").select(F.col("root").alias("asset_id"), "node")
    reports = union_sizes(touched.select(F.col("incident_id").alias("group"), F.col("asset_id").alias("part")),
                          hit.select(F.col("asset_id").alias("part"), F.col("node").alias("member"))
                          ).select(F.col("group").alias("incident_id"), F.col("size").alias("downstream_reports"))
    affected = touched.groupBy("incident_id").agg(F.count("*").alias("affected_tables"))
    return (open_ids.join(affected, "incident_id", "left")
            .join(reports, "incident_id", "left")
            .join(first_time, "incident_id", "left")
            .select("incident_id",
                    F.coalesce("affected_tables", F.lit(0)).alias("affected_tables"),
                    F.coalesce("downstream_reports", F.lit(0)).alias("downstream_reports"),
                    "first_event_time"))


def product_members(objects: DataFrame, assets: DataFrame) -> DataFrame:
    """(product_id, product_name, asset_id) for members of current data products
    that match a catalog urn case-insensitively; products with no matching
    member keep one row with a null asset_id."""
    products = current_objects(objects, ["data_product"])
    members = products.select(
        F.col("object_id").alias("product_id"), F.col("name").alias("product_name"),
        F.explode_outer(F.from_json("payload", "struct<members:array<string>>")["members"]).alias("member"))
    urns = assets.select("asset_id", F.lower("urn").alias("urn_key"))
    matched = members.join(urns, F.lower(members["member"]) == urns["urn_key"], "left")
    return matched.select("product_id", "product_name", "member", "asset_id")


def connected_assets_within_levels(assets: DataFrame, edges: DataFrame, objects: DataFrame,
                                   levels: int = 20) -> DataFrame:
    """Per data-product member (seed), itself at depth 0 and every asset
    upstream of it within ``levels`` edges, at the shortest depth."""
    seeds = (product_members(objects, assets).where(F.col("asset_id").isNotNull())
             .select(F.col("asset_id").alias("root"), F.col("asset_id").alias("node")))
    r = reach(edges, seeds, upstream=True, max_levels=levels)
    return r.select(F.col("root").alias("seed_id"), F.col("node").alias("asset_id"),
                    F.col("depth").cast("int").alias("depth"))


def watched_table_keys(monitors: DataFrame) -> DataFrame:
    """(table_key, monitor_id) for every entity of a live monitor or of one of
    its queries, trimmed and lower-cased."""
    live = monitors.where(~F.col("is_deleted"))
    query_entities = F.flatten(F.coalesce(
        F.transform("queries", lambda q: F.coalesce(q["entities"], F.array().cast("array<string>"))),
        F.array().cast("array<array<string>>")))
    ents = F.array_union(F.coalesce("entities", F.array().cast("array<string>")), query_entities)
    return (live.select("monitor_id", F.explode(ents).alias("e"))
            .select(name_key("e").alias("table_key"), "monitor_id").distinct())


def product_monitoring_coverage(assets: DataFrame, edges: DataFrame, objects: DataFrame,
                                monitors: DataFrame, levels: int = 20) -> tuple[DataFrame, DataFrame]:
    """Per current data product: connected non-report tables (members and
    their upstream within ``levels`` edges), how many a live monitor watches,
    and the percentage.  Returns ``(summary, detail)``; detail lists product,
    member, connected table and watching monitor (null when unwatched)."""
    members = product_members(objects, assets)
    products = members.select("product_id", "product_name").distinct()
    seeds = (members.where(F.col("asset_id").isNotNull())
             .select(F.col("asset_id").alias("root"), F.col("asset_id").alias("node")).distinct())
    r = reach(edges, seeds, upstream=True, max_levels=levels)
    non_reports = (assets.where(~is_report())
                   .select(F.col("asset_id").alias("node"),
                           name_key("full_table_id").alias("table_key")))
    connected = (members.where(F.col("asset_id").isNotNull())
                 .select("product_id", "member", F.col("asset_id").alias("root"))
                 .join(r, "root").join(non_reports, "node")
                 .select("product_id", "member", F.col("node").alias("table_id"), "table_key"))
    watch = watched_table_keys(monitors)
    detail = connected.join(watch, "table_key", "left").drop("table_key")
    per_table = (connected.select("product_id", "table_id", "table_key").distinct()
                 .join(watch.select("table_key").distinct().withColumn("w", F.lit(True)),
                       "table_key", "left"))
    counts = per_table.groupBy("product_id").agg(
        F.count("*").alias("connected_tables"),
        F.count_if(F.col("w").isNotNull()).alias("monitored_tables"))
    pct = F.when(F.col("connected_tables") == 0, F.lit(0.0)).otherwise(
        F.round((F.lit(100).cast("decimal(38,10)") * F.col("monitored_tables"))
                / F.col("connected_tables"), 2).cast("double"))
    summary = (products.join(counts, "product_id", "left")
               .select("product_id", "product_name",
                       F.coalesce("connected_tables", F.lit(0)).alias("connected_tables"),
                       F.coalesce("monitored_tables", F.lit(0)).alias("monitored_tables"))
               .withColumn("monitored_pct", pct))
    return summary, detail


def column_lineage(fields: DataFrame, assets: DataFrame) -> DataFrame:
    """Field-level lineage of each asset's latest schema version: one row per
    downstream destination of every field row of that version."""
    latest = fields.groupBy("asset_id").agg(F.max("version").alias("version"))
    rows = fields.join(latest, ["asset_id", "version"])
    d = rows.select("asset_id", "field_name", F.explode("downstream").alias("d"))
    urns = assets.select(F.col("asset_id").alias("dest_asset_id"), F.col("urn").alias("dest_urn"))
    return (d.select("asset_id", "field_name", F.col("d.dest_asset_id").alias("dest_asset_id"),
                     F.col("d.dest_fields").alias("dest_fields"),
                     F.col("d.non_selected").alias("non_selected"))
            .join(urns, "dest_asset_id", "left")
            .select("asset_id", "field_name", "dest_asset_id", "dest_urn", "dest_fields",
                    "non_selected"))


def lineage_edge_list(assets: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct direct edges between live catalog assets with their urns, and
    the vertex list of live assets.  Returns ``(edges, vertices)``."""
    live = assets.where(~F.col("is_deleted"))
    vertices = live.select("asset_id", "urn", "table_type", "table_name", "dataset", "full_table_id")
    s = live.select(F.col("asset_id").alias("src_id"), F.col("urn").alias("src_urn"))
    d = live.select(F.col("asset_id").alias("dst_id"), F.col("urn").alias("dst_urn"))
    out = graph_edges(edges).join(s, "src_id").join(d, "dst_id")
    return out.select("src_id", "dst_id", "src_urn", "dst_urn"), vertices


def lineage_components(assets: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Weakly connected components by min-label propagation with pointer jumping.

    Each round hooks every vertex to the smallest label among itself and its
    neighbours (one join and a map-side-combined min aggregate), then jumps
    each label to its label's label.  Labels only decrease and stay inside a
    component; at the fixed point every vertex carries its component's
    smallest id.  Every round is checkpointed; the driver only learns whether
    any label changed.
    """
    spark = assets.sparkSession
    checkpoint_root(spark)
    e = graph_edges(edges).where(F.col("src_id") != F.col("dst_id"))
    und = (e.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b"))
           .unionByName(e.select(F.col("dst_id").alias("a"), F.col("src_id").alias("b")))
           .distinct().checkpoint())
    vertices = (assets.select(F.col("asset_id").alias("v"))
                .unionByName(und.select(F.col("a").alias("v"))).distinct())
    labels = vertices.withColumn("c", F.col("v")).checkpoint()
    for _ in range(max_rounds):
        offers = (und.join(labels, und["a"] == labels["v"])
                  .select(und["b"].alias("v"), labels["c"].alias("c")))
        hooked = labels.unionByName(offers).groupBy("v").agg(F.min("c").alias("c"))
        parent = hooked.select(F.col("v").alias("c"), F.col("c").alias("pc"))
        jumped = (hooked.join(parent, "c", "left")
                  .select("v", F.least("c", F.coalesce("pc", "c")).alias("c"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("c", "old"), "v")
                   .where(F.col("c") != F.col("old")))
        labels = jumped
        if changed.isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    sizes = labels.groupBy("c").agg(F.count("*").alias("component_size"))
    return (labels.join(sizes, "c")
            .select(F.col("v").alias("asset_id"), F.col("c").alias("component_id"),
                    "component_size"))


def score_asset_importance(assets: DataFrame, edges: DataFrame, passed: float = 0.85, error: float = 1e-5) -> DataFrame:
    """(asset_id, score): an asset matters as much as what is built on it; scores add up to 1.

    Every asset passes the part ``passed`` of its score to its sources, evenly;
    without sources, to all assets.  That last rule, and what each asset has by
    itself, give all assets the same amount, so scores are proportional to the
    flow that starts with 1 everywhere.  Each round moves on only what the last
    one moved, until no asset receives more than ``error``.
    """
    checkpoint_root(assets.sparkSession)
    links = graph_edges(edges).where(F.col("src_id") != F.col("dst_id"))
    vertices = (assets.select("asset_id").unionByName(edges.select(F.col("src_id").alias("asset_id")))
                .unionByName(edges.select(F.col("dst_id").alias("asset_id"))).where("asset_id IS NOT NULL").distinct().checkpoint())
    share = links.groupBy("dst_id").agg((F.lit(passed) / F.count("*")).alias("share"))
    links = links.join(share, "dst_id").checkpoint()
    moved = vertices.withColumn("flow", F.lit(1.0))
    total = [moved]
    while True:
        moved = (links.join(moved, F.col("dst_id") == F.col("asset_id"))
                 .groupBy(F.col("src_id").alias("asset_id")).agg(F.sum(F.col("flow") * F.col("share")).alias("flow")).checkpoint())
        total.append(moved)
        if (moved.agg(F.max("flow")).first()[0] or 0) <= error:
            break
    flow = reduce(DataFrame.unionAll, total).groupBy("asset_id").agg(F.sum("flow").alias("flow")).checkpoint()
    return flow.select("asset_id", (F.col("flow") / F.lit(flow.agg(F.sum("flow")).first()[0] or 1.0)).alias("score"))


def report_upstream_staleness(assets: DataFrame, edges: DataFrame, stats: DataFrame, as_of,
                              max_minutes: int = 1440) -> DataFrame:
    """How stale the inputs of each live report are at ``as_of``.

    Upstream tables as in :func:`report_upstream_tables`.  A table's last
    update is its latest non-null ``last_modified`` at or before ``as_of``
    (reduced per asset before the join, so the measurement history never
    meets the lineage); staleness is the whole minutes since then.  A table
    is stale when staleness exceeds ``max_minutes`` or it never updated.
    One row per live report with an upstream table.
    """
    up = report_upstream_tables(assets, edges).select("report_id", F.col("table_id").alias("asset_id"))
    last = (stats.where(F.col("last_modified").isNotNull() & (F.col("last_modified") <= F.lit(as_of)))
            .groupBy("asset_id").agg(F.max("last_modified").alias("last_update")))
    minutes = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_update"))
                      / 60_000_000).cast("bigint")
    j = up.join(last, "asset_id", "left").withColumn("staleness", minutes)
    stale = F.col("staleness").isNull() | (F.col("staleness") > max_minutes)
    return j.groupBy("report_id").agg(
        F.count("*").alias("upstream_tables"),
        F.count_if(stale).alias("stale_tables"),
        F.count_if(F.col("staleness").isNull()).alias("never_updated"),
        F.max("staleness").alias("max_staleness_minutes"))


def incident_hotspots(assets: DataFrame, edges: DataFrame, events: DataFrame) -> DataFrame:
    """Per catalog asset named by any incident's table events: distinct
    incidents, distinct open incidents, the latest table event and the number
    of live reports reachable downstream by one or more edges.  Events are
    reduced to one row per table key before they meet the catalog, and one
    downstream search serves every hot table."""
    tev = events.where(F.col("event_kind") == "table_event").withColumn("table_key", name_key("table_name"))
    open_ids = open_incident_ids(events).withColumn("is_open", F.lit(True))
    per_key = (tev.join(open_ids, "incident_id", "left")
               .groupBy("table_key")
               .agg(F.count_distinct("incident_id").alias("incidents"),
                    F.count_distinct(F.when(F.col("is_open"), F.col("incident_id"))).alias("open_incidents"),
                    F.max("event_time").alias("last_event_time")))
    hot = (assets.select("asset_id", "full_table_id", name_key("full_table_id").alias("table_key"))
           .join(per_key, "table_key"))
    seeds = hot.select(F.col("asset_id").alias("root"), F.col("asset_id").alias("node"))
    live_reports = assets.where(is_report() & ~F.col("is_deleted")).select(F.col("asset_id").alias("node"))
    r = reach(edges_between(edges, seeds, live_reports), seeds).where(F.col("depth") > 0)
    reports = (r.join(live_reports, "node", "left_semi")
               .groupBy(F.col("root").alias("asset_id")).agg(F.count_distinct("node").alias("downstream_reports")))
    return (hot.join(reports, "asset_id", "left")
            .select("asset_id", "full_table_id", "incidents", "open_incidents", "last_event_time",
                    F.coalesce("downstream_reports", F.lit(0)).alias("downstream_reports")))


def incident_root_causes(assets: DataFrame, edges: DataFrame, events: DataFrame, hours: int = 24) -> DataFrame:
    """For each open incident, the earliest open incident that may have caused it.

    A cause opened before it, at most ``hours`` earlier, on a table that it
    touches too or that lies upstream of one.  Times are cut into windows of
    that length, so incidents on a busy table meet only their neighbours in time.
    """
    opened = (events.groupBy("incident_id").agg(F.min("event_time").alias("opened_at"))
              .join(open_incident_ids(events), "incident_id", "left_semi"))
    touched = touched_assets(events, assets).select("incident_id", F.col("asset_id").alias("node")).join(
        opened, "incident_id").checkpoint()
    nodes = touched.select("node").distinct()
    upstream = reach(edges_between(edges, nodes, nodes), nodes.select(F.col("node").alias("root"), "node"),
                     upstream=True).join(nodes, "node", "left_semi")

    length = hours * 3_600_000_000
    window = F.floor(F.unix_micros("opened_at") / F.lit(length))
    effects = (touched.withColumnRenamed("node", "root").join(upstream.select("root", "node"), "root")
               .select("incident_id", "opened_at", "node").distinct()
               .withColumn("window", F.explode(F.array(window - 1, window))))
    causes = touched.select(F.col("incident_id").alias("cause_id"), F.col("opened_at").alias("cause_at"), "node",
                            window.alias("window"))
    age = F.unix_micros("opened_at") - F.unix_micros("cause_at")
    found = (effects.join(causes, ["node", "window"]).where((age > 0) & (age <= length))
             .select("incident_id", "cause_id", "cause_at").distinct()
             .groupBy("incident_id").agg(F.count("*").alias("causes"),
                                         F.min_by("cause_id", F.struct("cause_at", "cause_id")).alias("cause_id")))
    return opened.join(found, "incident_id", "left").select(
        "incident_id", "opened_at", F.coalesce("causes", F.lit(0)).alias("causes"), "cause_id")
