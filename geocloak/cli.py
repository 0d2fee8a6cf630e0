"""Command-line interface: `python -m geocloak {search,cloak,run,list}`."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import sys
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from geocloak.plans.private_search import (
    SearchConfig,
    run_recorded_search,
    run_scored_search,
)
from geocloak.plans.registry import discover_jobs, get_job_options
from geocloak.plans.surrogates import publish_surrogates
from geocloak.session import get_session
from geocloak.sources.database import DatabaseError
from geocloak.sources.nodes_csv import read_nodes_csv
from geocloak.sources.results import read_results, write_results


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("geocloak").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        args.command(args)
    except (ValueError, DatabaseError, AnalysisException) as error:
        print(f"geocloak: {error}", file=sys.stderr)
        return 1
    if "output" in args:
        print(f"Wrote {args.output} in {time.monotonic() - start_time:.1f} s")
    return 0


def _search(args: argparse.Namespace) -> None:
    config = SearchConfig(args.u, args.k, args.p, args.parts, args.nn)
    nodes_df = read_nodes_csv(get_session(), args.nodes, schema=None)
    run_search = run_recorded_search if args.no_score else run_scored_search
    result_df = run_search(nodes_df, args.output, config, args.seed)
    read_results(nodes_df.sparkSession, f"{args.output}/private_neighbors").show()
    result_df.show()


def _cloak_command(args: argparse.Namespace) -> None:
    publish_surrogates(get_session(), args.data, args.output, args.k, args.seed)


def _run_command(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = dict(args.set)
    defaults = get_job_options(job)
    for name, value in options.items():
        if name not in defaults:
            raise ValueError(
                f"{args.job} has no option {name!r}; it has {', '.join(defaults) or 'none'}"
            )
        if isinstance(value, str) and not isinstance(defaults[name], str | None):
            raise ValueError(
                f"{name} must be a value like {defaults[name]!r}, not {value!r}"
            )
    if "seed" in defaults and "seed" not in options:
        raise ValueError(
            f"{args.job} publishes random draws, so give it a secret seed: --set seed=NUMBER"
        )
    if "output" in defaults:
        options["output"] = args.output
    write_results(
        job(get_session(), args.data, **options), f"{args.output}/result", args.format
    ).show()


def _list_command(_: argparse.Namespace) -> None:
    lines = []
    for name, job in discover_jobs().items():
        options = (
            f"{option}={value!r}"
            for option, value in get_job_options(job).items()
            if option != "output"
        )
        lines += [
            " ".join([name, *options]),
            f"    {inspect.getdoc(job).splitlines()[0]}",
        ]
    sys.stdout.write("\n".join(lines) + "\n")


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="geocloak", description="Private nearest-neighbour analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    search_parser = subparsers.add_parser(
        "search", help="find and score private neighbours in a node file"
    )
    search_parser.set_defaults(command=_search)
    search_parser.add_argument("u", type=int, help="highest user id")
    search_parser.add_argument(
        "k", type=int, help="POIs that each anonymity square must hold"
    )
    search_parser.add_argument("p", type=int, help="highest POI id")
    search_parser.add_argument(
        "parts", type=int, help="tasks of every search and partitions of every shuffle"
    )
    search_parser.add_argument("nn", type=int, help="neighbours per user")
    search_parser.add_argument(
        "--nodes", required=True, help="CSV file or folder with the columns id and geom"
    )
    search_parser.add_argument(
        "--no-score", action="store_true", help="skip the true neighbours and the score"
    )

    cloak_parser = subparsers.add_parser(
        "cloak", help="publish the accounts' surrogate lookup table"
    )
    cloak_parser.set_defaults(command=_cloak_command)
    cloak_parser.add_argument(
        "k", type=int, help="POIs that each anonymity square must hold"
    )

    run_parser = subparsers.add_parser(
        "run", help="run any job and publish its result at OUTPUT/result"
    )
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name shown by the list command",
    )
    run_parser.add_argument(
        "--format", default="parquet", help="file format of the result"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_list_command
    )

    for subparser in (search_parser, cloak_parser):
        subparser.add_argument(
            "--seed", type=int, required=True, help="fixes the draws; keep it secret"
        )
    for subparser in (cloak_parser, run_parser):
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
    for subparser in (search_parser, cloak_parser, run_parser):
        subparser.add_argument(
            "--output", required=True, help="folder for the published tables"
        )
    return parser
