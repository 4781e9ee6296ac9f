"""Rank the graph in a folder of edge-list files."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkloom.filesystem import require_paths_exist, require_new_paths
from linkloom.jobs import crawl, ranking
from linkloom.jobs.resumable import run_resumable_ranking
from linkloom.plans.workspace import store
from linkloom.session import build_session
from linkloom.sources.edge_files import validate_edge_lines
from linkloom.sources.line_files import read_numbered_lines
from linkloom.sources.score_files import latest_score_pairs

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. The exit code is 2 for invalid arguments and 1 for invalid input data or paths."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="linkloom: %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = build_session(f"linkloom {args.job}", args.master)
    try:
        args.run(spark, args)
    except (OSError, ValueError, OverflowError) as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_spectral(spark: SparkSession, args: argparse.Namespace) -> None:
    """unit-length scores, scaled by the pruned graph's singular value"""
    ranking.spectral_job(
        spark,
        _build_edge_source(args),
        args.threshold,
        args.iterations,
        args.output,
        args.crossed_start,
    )


def _run_spectral_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """scores kept in range by the singular value alone"""
    ranking.spectral_raw_job(
        spark, _build_edge_source(args), args.threshold, args.iterations, args.output
    )


def _run_classic(spark: SparkSession, args: argparse.Namespace) -> None:
    """scores with a global norm in every update"""
    ranking.classic_job(spark, _build_edge_source(args), args.iterations, args.output)


def _run_sqrt_n(spark: SparkSession, args: argparse.Namespace) -> None:
    """scores from a uniform start, in OUTPUT/hubs and OUTPUT/authorities"""
    hubs_path = f"{args.output}/hubs"
    authorities_path = f"{args.output}/authorities"
    ranking.sqrt_n_job(
        spark, _build_edge_source(args), hubs_path, authorities_path, args.iterations
    )


def _run_pagerank_gramian(spark: SparkSession, args: argparse.Namespace) -> None:
    """PageRank in OUTPUT/pagerank and eigenvalue-scaled scores in OUTPUT/scores"""
    ranking.pagerank_gramian_job(
        spark, _build_edge_source(args), args.output, args.threshold, args.iterations
    )


def _run_warm_start(spark: SparkSession, args: argparse.Namespace) -> None:
    """continue from earlier score files"""
    require_paths_exist(spark, input=args.input, scores=args.scores)
    require_new_paths(spark, output=args.output)
    source = _build_edge_source(args)
    quarantine_path = source.quarantine and f"{source.quarantine}-scores"
    previous_scores = latest_score_pairs(
        read_numbered_lines(spark, args.scores), quarantine_path
    )
    ranking.warm_start_job(spark, source, previous_scores, args.output, args.iterations)


def _run_resumable(spark: SparkSession, args: argparse.Namespace) -> None:
    """rank a Parquet edge table, saving progress; run it again to continue"""
    require_paths_exist(spark, input=args.input)
    edges = spark.read.parquet(args.input)
    run_resumable_ranking(
        edges, args.state, args.output, args.iterations, args.stop_after
    )


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """write a Parquet report per edge file, and fail if any has a bad line"""
    require_paths_exist(spark, input=args.input)
    require_new_paths(spark, output=args.output)
    report = store(
        validate_edge_lines(read_numbered_lines(spark, args.input)), args.output
    )
    if invalid_file_count := report.filter("NOT loadable").count():
        raise ValueError(
            f"{invalid_file_count} of the files have bad lines; see {args.output}"
        )


def _run_extract_links(spark: SparkSession, args: argparse.Namespace) -> None:
    """turn a Parquet table of url and html into OUTPUT/edges and OUTPUT/dictionary"""
    require_paths_exist(spark, input=args.input)
    crawl.write_crawl_graph(spark.read.parquet(args.input), args.output)


def _run_resolve_redirects(spark: SparkSession, args: argparse.Namespace) -> None:
    """rewrite a Parquet edge table as OUTPUT/edges, with links led past the redirects"""
    require_paths_exist(spark, input=args.input, redirects=args.redirects)
    crawl.resolve_redirects(
        spark.read.parquet(args.input), spark.read.parquet(args.redirects), args.output
    )


def _build_edge_source(args: argparse.Namespace) -> ranking.EdgeFiles:
    quarantine_path = args.quarantine or f"{args.output.rstrip('/')}.quarantine"
    return ranking.EdgeFiles(args.input, None if args.strict else quarantine_path)


def _parse_count(text: str) -> int:
    if not (text.isascii() and text.isdigit()):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 0"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Command, **int_options: int | None
    ) -> argparse.ArgumentParser:
        """Register a subcommand. Integer options with a default of ``None`` are required."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="folder to read")
        subparser.add_argument("output", help="folder to write; it must not exist")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        for option, default in int_options.items():
            subparser.add_argument(
                f"--{option}",
                type=_parse_count,
                default=default,
                required=default is None,
            )
        return subparser

    def add_file_job(
        name: str, handler: Command, **int_options: int | None
    ) -> argparse.ArgumentParser:
        subparser = add_job(name, handler, **int_options)
        error_mode_group = subparser.add_mutually_exclusive_group()
        error_mode_group.add_argument(
            "--strict", action="store_true", help="fail on a bad line"
        )
        error_mode_group.add_argument(
            "--quarantine", help="folder for bad lines (OUTPUT.quarantine)"
        )
        return subparser

    add_file_job(
        "spectral", _run_spectral, threshold=None, iterations=None
    ).add_argument(
        "--crossed-start",
        action="store_true",
        help="start hubs from in-degrees and vice versa",
    )
    add_file_job("spectral-raw", _run_spectral_raw, threshold=None, iterations=None)
    add_file_job("classic", _run_classic, iterations=None)
    add_file_job("sqrt-n", _run_sqrt_n, iterations=30)
    add_file_job("pagerank-gramian", _run_pagerank_gramian, threshold=1, iterations=50)
    add_file_job("warm-start", _run_warm_start, iterations=3).add_argument(
        "--scores", required=True, help="folder of earlier score-pair files"
    )
    resumable_parser = add_job("resumable", _run_resumable, iterations=None)
    resumable_parser.add_argument(
        "--state", required=True, help="folder that keeps the progress"
    )
    resumable_parser.add_argument(
        "--stop-after", type=_parse_count, help="pause after this iteration"
    )
    add_job("validate", _run_validate)
    add_job("extract-links", _run_extract_links)
    add_job("resolve-redirects", _run_resolve_redirects).add_argument(
        "--redirects", required=True, help="Parquet table with the id of each redirect"
    )
    return parser
