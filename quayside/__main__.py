"""CLI entry point: ``python -m quayside list``, ``describe JOB`` or ``run JOB DATA_DIR [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from quayside.catalog import Job, load_jobs, get_job_options, get_required_options
from quayside.session import build_session


def parse_options(job: Job, option_args: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs into keyword arguments. Values are parsed as JSON, except for string options."""
    job_options, options = get_job_options(job), {}
    for arg in option_args:
        name, _, raw_value = arg.partition("=")
        if name not in job_options:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(job_options) or 'none'}"
            )
        is_string = (
            job_options[name].annotation.startswith("str") and raw_value != "null"
        )
        options[name] = raw_value if is_string else json.loads(raw_value)
    if missing := [name for name in get_required_options(job) if name not in options]:
        raise ValueError(f"{job.__name__} needs the options: {', '.join(missing)}")
    return options


def _parser(names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Load and analyse yearly import records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and its options"
    )
    describe_parser.add_argument("job", choices=names, metavar="JOB")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=names, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="options of the job, such as year=2024",
    )
    run_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of printing its start",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, available: dict[str, Job] | None = None
) -> None:
    available = available or load_jobs()
    parser = _parser(list(available))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in available.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = available[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, option in get_job_options(job).items():
            print(
                f"  {name}: {'required' if option.default is option.empty else repr(option.default)}"
            )
        return

    try:
        options = parse_options(job, args.options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result_df = job(build_session(), args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
