"""The batch analytics report: seven sections over one transfer graph.

Sections, in order: graph diameter, shortest path, label propagation, wallet
analytics, PageRank, triangle counts and connected components. The report is
a DataFrame ``section_no, line_no, section, line``; every line is rendered
with Spark string functions, so numbers print in JVM form (``22.0``,
``1.0E-4``). Only small per-section results (top-10 lists, single rows) feed
the lines; the heavy work stays in the distributed operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.operators import communities, components, flows, paths, ranking, triangles
from txweave.operators.diameter import diameter
from txweave.operators.graph import TransactionGraph, build_graph
from txweave.sinks import text_files
from txweave.sources import export_lines

SECTION_TITLES = (
    "Graph Diameter",
    "Shortest Path In The Graph",
    "Label Propagation",
    "Vertices Analytics",
    "Page Rank",
    "Count Triangles",
    "Connectives",
)


@dataclass(frozen=True)
class ReportSettings:
    """The job's parameters; the defaults are the usual report settings."""

    src_address: str | None = None
    dst_address: str | None = None
    pagerank_tolerance: float = 0.001
    pagerank_iterations: int = 15
    label_iterations: int = 7
    top: int = 10
    bands: int = 5
    with_diameter: bool = True  # by far the slowest section; without it the report starts with the shortest path


def _text(c: Column) -> Column:
    """JVM rendering of a number or id, as Spark's cast to string gives it."""
    return c.cast("string")


# Closing blank lines are numbered from here, after any line that a section can hold.
TAIL_LINE = 2**31 - 16


def _section(no: int, lines: DataFrame, blanks: int = 4) -> DataFrame:
    """Title line, the section's lines (``line_no, line``) and the blank lines that close it."""
    spark = lines.sparkSession
    title = SECTION_TITLES[no - 1]
    head = spark.range(1).select(F.lit(0).alias("line_no"), F.lit(f"####### {title} #######").alias("line"))
    tail = spark.range(blanks).select((F.lit(TAIL_LINE) + F.col("id")).cast("int").alias("line_no"), F.lit("").alias("line"))
    body = lines.select(F.col("line_no").cast("int").alias("line_no"), "line")
    return head.unionByName(body).unionByName(tail).select(
        F.lit(no).alias("section_no"), "line_no", F.lit(title).alias("section"), "line"
    )


def _name(address: Column, vertex_id: Column) -> Column:
    """A wallet's printed name: its address, or its id when it has none."""
    return F.coalesce(address, _text(vertex_id))


def diameter_lines(graph: TransactionGraph) -> DataFrame:
    d = diameter(graph)
    return d.select(
        F.lit(1).alias("line_no"),
        F.format_string(
            "Diameter: %s. From %s to %s",
            _text(F.col("distance")),
            F.coalesce(F.col("src_address"), _text(F.col("src")), F.lit("")),
            F.coalesce(F.col("dst_address"), _text(F.col("dst")), F.lit("")),
        ).alias("line"),
    )


def shortest_path_lines(graph: TransactionGraph, src_address: str, dst_address: str) -> DataFrame:
    route = paths.shortest_path(graph, src_address, dst_address).persist(StorageLevel.MEMORY_AND_DISK)
    connected = route.filter(F.col("total_distance").isNotNull())
    summary = connected.filter(F.col("hop") == 0).select(
        F.lit(1).alias("line_no"),
        F.format_string(
            "Shortest path from %s to %s is %s", F.lit(src_address), F.lit(dst_address),
            _text(F.col("total_distance")),
        ).alias("line"),
    )
    header = connected.filter(F.col("hop") == 0).select(F.lit(2).alias("line_no"), F.lit("Path hops:").alias("line"))
    hops = connected.select((F.col("hop") + 3).alias("line_no"), _name(F.col("address"), F.col("id")).alias("line"))
    apart = route.filter(F.col("total_distance").isNull()).select(
        F.lit(1).alias("line_no"),
        F.lit(f"Vertices {src_address} and {dst_address} are not connected to each other").alias("line"),
    )
    # A route is followed by one more blank line than the notice that there is none.
    spacer = header.select(F.lit(TAIL_LINE - 1).alias("line_no"), F.lit("").alias("line"))
    return summary.unionByName(header).unionByName(hops).unionByName(spacer).unionByName(apart)


def label_lines(labels: DataFrame, labels_path: str) -> DataFrame:
    count = labels.agg(F.count(F.lit(1)).alias("n"))
    return count.select(
        F.lit(1).alias("line_no"), F.format_string("Label propagation result count %s", _text(F.col("n"))).alias("line")
    ).unionByName(
        count.select(F.lit(2).alias("line_no"), F.lit(f"Label propagation exact values saved in {labels_path}").alias("line"))
    )


_EXTREME_LINES = (
    ("most_spent", "Most spent vertex is %s with total value %s", False),
    ("most_received", "Most received vertex is %s with total value %s", False),
    ("most_fee_paid", "Most spent fee vertex is %s with total value %s", False),
    ("least_fee_paid", "Least spent fee vertex is %s with total value %s", False),
    ("max_degree", "Max vertex %s degree value %s", True),
    ("max_in_degree", "Max vertex %s inDegree value %s", True),
    ("max_out_degree", "Max vertex %s outDegree value %s", True),
)


def extremes_lines(graph: TransactionGraph) -> DataFrame:
    rows = flows.wallet_extremes(graph)
    line = F.lit(None).cast("string")
    line_no = F.lit(None).cast("int")
    for i, (measure, fmt, whole) in reversed(list(enumerate(_EXTREME_LINES, start=1))):
        figure = F.col("total").cast("bigint") if whole else F.col("total")
        is_it = F.col("measure") == F.lit(measure)
        line = F.when(is_it, F.format_string(fmt, _name(F.col("address"), F.col("id")), _text(figure))).otherwise(line)
        line_no = F.when(is_it, F.lit(i)).otherwise(line_no)
    return rows.select(line_no.alias("line_no"), line.alias("line"))


def pagerank_lines(graph: TransactionGraph, settings: ReportSettings) -> DataFrame:
    dynamic = ranking.ranked(graph, ranking.pagerank_dynamic(graph, settings.pagerank_tolerance), settings.top)
    static = ranking.ranked(graph, ranking.pagerank_static(graph, settings.pagerank_iterations), settings.top)
    spark = graph.spark

    def fmt(df: DataFrame, first_line: int) -> DataFrame:
        return df.select(
            (F.col("position") + first_line).alias("line_no"),
            F.format_string("(%s,%s)", _name(F.col("address"), F.col("id")), _text(F.col("rank"))).alias("line"),
        )

    offset = settings.top + 2
    fixed = spark.createDataFrame(
        [(1, f"Top {settings.top} rank (dynamic):"), (offset, ""), (offset + 1, f"Top {settings.top} rank (static):")],
        "line_no int, line string",
    )
    return fixed.unionByName(fmt(dynamic, 1)).unionByName(fmt(static, offset + 1))


def triangle_lines(graph: TransactionGraph, bands: int) -> DataFrame:
    banded = triangles.banded_triangle_counts(graph, bands)
    listed = banded.agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("band", "vertex_triangle_sum"))),
                lambda x: x["vertex_triangle_sum"].cast("string"),
            ),
            ", ",
        ).alias("sums")
    )
    return listed.select(
        F.lit(1).alias("line_no"),
        F.format_string(f"Triangles count for {bands} subsequent subgraph: List(%s)", F.col("sums")).alias("line"),
    )


def component_lines(labelled: DataFrame, components_path: str) -> DataFrame:
    counted = components.component_count(labelled)
    return counted.select(
        F.lit(1).alias("line_no"),
        F.format_string("Total connectives count is %s", _text(F.col("reported_components"))).alias("line"),
    ).unionByName(
        counted.select(
            F.lit(2).alias("line_no"), F.lit(f"Total connectives exact result saved in {components_path}").alias("line")
        )
    )


def default_route_ends(graph: TransactionGraph) -> tuple[str, str]:
    """The smallest listed id that sends, and the largest listed id."""
    senders = graph.edges.select(F.col("src").alias("id")).distinct()
    listed = graph.vertices.filter(F.col("address").isNotNull())
    first = listed.join(senders, "id", "left_semi").orderBy("id").select("address").limit(1).collect()
    last = listed.orderBy(F.col("id").desc()).select("address").limit(1).collect()
    if not first or not last:
        raise ValueError("the graph has no listed sender to route from")
    return first[0][0], last[0][0]


def analytics_report(graph: TransactionGraph, labels_path: str, components_path: str,
                     settings: ReportSettings = ReportSettings(),
                     overwrite: bool = False) -> DataFrame:
    """Run the analyses, write the labels and components files, return the report rows."""
    src_address, dst_address = settings.src_address, settings.dst_address
    if src_address is None or dst_address is None:
        default_src, default_dst = default_route_ends(graph)
        src_address = src_address or default_src
        dst_address = dst_address or default_dst

    labels = communities.labelled_with_addresses(
        graph, communities.label_propagation(graph, settings.label_iterations)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    text_files.write_labels(labels, labels_path, overwrite)
    labelled = components.with_components(graph).persist(StorageLevel.MEMORY_AND_DISK)
    text_files.write_components(components.component_summary(labelled), components_path, overwrite)

    sections = [
        *([_section(1, diameter_lines(graph))] if settings.with_diameter else []),
        _section(2, shortest_path_lines(graph, src_address, dst_address), blanks=3),
        _section(3, label_lines(labels, labels_path)),
        _section(4, extremes_lines(graph)),
        _section(5, pagerank_lines(graph, settings)),
        _section(6, triangle_lines(graph, settings.bands)),
        _section(7, component_lines(labelled, components_path)),
    ]
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    # The last section carries no trailing separator.
    report = report.filter(~((F.col("section_no") == 7) & (F.col("line_no") >= TAIL_LINE)))
    return report.orderBy("section_no", "line_no")


def graph_report_from_lines(spark: SparkSession, wallet_lines: DataFrame, transfer_lines: DataFrame,
                            out_dir: str, settings: ReportSettings = ReportSettings(),
                            report_path: str | None = None) -> DataFrame:
    """The whole batch job from raw export lines.

    Cleans and parses both line tables (malformed lines are written aside),
    builds the graph, writes ``labels/`` and ``components/`` under ``out_dir``
    and the report once to ``report_path`` (default ``out_dir/report``), a
    path that must not exist yet, and returns the report rows.
    """
    cleaned_wallets = export_lines.normalize_lines(wallet_lines)
    cleaned_transfers = export_lines.normalize_lines(transfer_lines)
    wallets_classified = export_lines.classify_wallet_lines(cleaned_wallets).persist(StorageLevel.MEMORY_AND_DISK)
    transfers_classified = export_lines.classify_transfer_lines(cleaned_transfers).persist(StorageLevel.MEMORY_AND_DISK)
    bad = wallets_classified.filter(F.col("reason").isNotNull()).select(
        F.lit("wallet_lines").alias("source"), "file", "line_no", "line", "reason"
    ).unionByName(
        transfers_classified.filter(F.col("reason").isNotNull()).select(
            F.lit("transfer_lines").alias("source"), "file", "line_no", "line", "reason"
        )
    )
    bad.write.mode("errorifexists").parquet(f"{out_dir}/malformed")
    wallets = wallets_classified.filter(F.col("reason").isNull()).select("id", "address")
    transfers = transfers_classified.filter(F.col("reason").isNull()).select(*export_lines.TRANSFER_FIELDS)
    graph = build_graph(wallets, transfers).persist()
    report = analytics_report(
        graph, f"{out_dir}/labels", f"{out_dir}/components", settings
    ).persist(StorageLevel.MEMORY_AND_DISK)
    text_files.write_report_text(report, report_path or f"{out_dir}/report")
    return report
