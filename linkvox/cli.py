"""The command line: `python -m linkvox JOB ...`, or `spark-submit linkvox/__main__.py JOB ...` on a cluster."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from linkvox.box import FULL_BOX, ROTATION_ANGLES, Box
from linkvox.functions.voxels import LEGACY_LABELS, STANDARD_LABELS
from linkvox.operators.links.pagerank import DAMPING, ITERATIONS, TOP_COUNT
from linkvox.operators.links.search import find_pages
from linkvox.plans import ranking, scans, search_index, training
from linkvox.plans.page_store import PageStore
from linkvox.plans.resumable_ranking import run_ranking
from linkvox.plans.training_store import TrainingStore
from linkvox.plans.voxel_store import VoxelStore
from linkvox.queries import all_queries
from linkvox.session import build_session
from linkvox.sources.dumps import read_page_dump
from linkvox.sources.tables import SCHEMAS
from linkvox.storage.workspace import write_table
from linkvox.streaming import links as link_streams
from linkvox.streaming import scans as scan_streams
from linkvox.streaming.feeds import read_file_stream

Job = Callable[[SparkSession, argparse.Namespace], None]

# Each streaming job, and the input table whose rows it takes.
STREAMS = {
    "links": (link_streams.collect_links, "dump_lines"),
    "edits": (link_streams.follow_edits, "dump_updates"),
    "edit-health": (link_streams.watch_edit_feed, "dump_updates"),
    "daily-targets": (link_streams.count_daily_sources, "page_links"),
    "top-pages": (link_streams.refresh_top_pages, "page_links"),
    "stack-pairs": (scan_streams.pair_arrivals, "stack_files"),
    "training-set": (scan_streams.extend_training_set, "stack_files"),
    "voxel-labels": (scan_streams.label_arriving_voxels, "voxel_lines"),
}


def rank_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the best pages of a folder of bz2 page dumps as one text file."""
    rules = replace(
        ranking.LEGACY_RULES if args.legacy else ranking.STANDARD_RULES,
        damping=args.damping,
    )
    if args.iterations is not None:
        rules = replace(rules, iterations=args.iterations)
    ranking.rank_dump(spark, args.input, args.output, args.top, rules)


def build_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the link table of a folder of bz2 page dumps."""
    ranking.build_graph(spark, args.input, args.output)


def build_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the search index of a folder of bz2 page dumps."""
    search_index.build_index(read_page_dump(spark, args.input), args.output)


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the best-ranked pages that have all the given words, from the output of build-index."""
    hits = find_pages(
        search_index.read_index(spark, args.input), " ".join(args.words), args.top
    )
    write_table(hits, f"{args.output}/hits")


def rank_links(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the rank of every page of a Parquet table of links (src, dst)."""
    links = spark.read.parquet(args.input)
    if args.resume_in:
        ranks = run_ranking(spark, args.resume_in, links, args.iterations, args.damping)
        write_table(ranks.select("page", "rank"), f"{args.output}/ranks")
    else:
        ranking.rank_link_list(links, args.output, args.iterations, args.damping)


def rank_adjacency(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the full rank listing of a folder of adjacency text."""
    ranking.rank_adjacency(
        spark, args.input, args.output, args.iterations, args.damping
    )


def publish_top(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the best pages of each run in an archive of rank listings."""
    ranking.publish_top_pages(spark, args.input, args.output, args.top)


def merge_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of page edits into the page store in the output folder."""
    store = PageStore(spark, args.output)
    if args.dump:
        store.load_dump(read_page_dump(spark, args.dump))
    store.merge_updates(spark.read.parquet(args.input))


def validate_stacks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the status of every file in a folder of scans."""
    scans.validate_folder(
        spark, args.input, spark.read.parquet(args.manifest), args.output
    )


def load_stacks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode a folder of stacks into a table of voxels."""
    scans.load_stacks(spark, args.input, args.output)


def merge_voxel_text(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of voxel text into the voxel store in the output folder."""
    VoxelStore(spark, args.output).merge_lines(spark.read.parquet(args.input))


def training_set(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the labelled neighbourhood vectors of a folder of stack pairs."""
    records = training.build_from_stacks(
        spark,
        args.input,
        args.output,
        args.box,
        args.include,
        args.exclude,
        packed=not (args.arrays or args.text),
        labels=LEGACY_LABELS if args.legacy else STANDARD_LABELS,
        turns=ROTATION_ANGLES if args.rotate else None,
    )
    if args.text:
        export = (
            training.export_text_per_volume if args.legacy else training.export_text
        )
        export(records, args.output)


def extend_training_set(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add those stack pairs of a folder to a training set that it does not hold yet."""
    TrainingStore(spark, args.output, args.box).add_folder(args.input)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed the Parquet files that arrive in a folder to a streaming job, continuing where it last stopped."""
    define_job, table = STREAMS[args.name]
    job = define_job(
        read_file_stream(spark, args.input, SCHEMAS[table], args.files_per_batch),
        args.output,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(**trigger).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables and write its result as Parquet."""
    write_table(
        all_queries()[args.name](spark, args.input), f"{args.output}/{args.name}"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkvox",
        description="Link analysis of wikis and training data from 3-D scans.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Job) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.add_argument("input", help="input folder or table")
        sub.add_argument("output", help="output folder")
        sub.set_defaults(job=job)
        return sub

    dump, links, adjacency, top, find = map(
        command, (rank_dump, rank_links, rank_adjacency, publish_top, search)
    )
    for sub in (dump, links, adjacency):
        sub.add_argument(
            "--iterations", type=int, default=None if sub is dump else ITERATIONS
        )
        sub.add_argument(
            "--damping",
            type=float,
            default=DAMPING,
            help="probability of following a link",
        )
    for sub in (dump, top, find):
        sub.add_argument("--top", type=int, default=TOP_COUNT, help="pages to list")
    dump.add_argument(
        "--legacy",
        action="store_true",
        help="nine iterations, surviving loops and parallel links",
    )
    links.add_argument(
        "--resume-in",
        metavar="FOLDER",
        help="save every iteration here and continue from the last",
    )
    find.add_argument("--words", required=True, nargs="+", metavar="WORD")
    command(build_graph)
    command(build_index)
    command(merge_edits).add_argument(
        "--dump", metavar="FOLDER", help="page dump to load first, for a new store"
    )

    command(validate_stacks).add_argument(
        "--manifest", required=True, help="Parquet table of file_name, nx, ny, nz"
    )
    command(load_stacks)
    command(merge_voxel_text)
    once, incremental = map(command, (training_set, extend_training_set))
    for sub in (once, incremental):
        sub.add_argument(
            "--box",
            type=Box.parse,
            default=FULL_BOX,
            help="three odd sides (default %(default)s)",
        )
    once.add_argument(
        "--include", type=int, nargs="+", metavar="ID", help="use only these volumes"
    )
    once.add_argument(
        "--exclude",
        type=int,
        nargs="+",
        metavar="ID",
        default=(),
        help="leave out these volumes",
    )
    once.add_argument(
        "--rotate",
        action="store_true",
        help="add the three quarter turns of every record",
    )
    once.add_argument(
        "--legacy",
        action="store_true",
        help="foreground is 0, nothing is unknown, text sorts as text",
    )
    once.add_argument(
        "--arrays", action="store_true", help="store vectors as arrays instead of bytes"
    )
    once.add_argument(
        "--text", action="store_true", help="also write label and vector as sorted text"
    )

    follow = command(stream)
    follow.add_argument("--name", required=True, choices=STREAMS)
    follow.add_argument("--files-per-batch", type=int, default=1000)
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every so often: "5 minutes"',
    )
    command(query).add_argument(
        "--name", required=True, choices=all_queries(), metavar="QUERY"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    args.job(
        SparkSession.getActiveSession()
        or build_session(f"linkvox {args.job.__name__}", args.master),
        args,
    )
