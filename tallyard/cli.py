"""Run any job from the command line. A job's options are the parameters of its function."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence

from tallyard.jobs import JOBS
from tallyard.operators.constraints import ConstraintError
from tallyard.plans.warehouse.star import ReconciliationError
from tallyard.session import build_session


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "tallyard"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="folder of the input tables or of script files"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; otherwise it is shown"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for param in list(inspect.signature(job).parameters.values())[2:]:
        is_text = param.annotation in ("str", "str | None")
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type=str if is_text else json.loads,
            metavar="TEXT" if is_text else "JSON",
            default=param.default,
            help=f"default: {json.dumps(param.default, default=dict)}",
        )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "tallyard",
) -> int:
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    try:
        result = job(build_session(), **options)
    except (ConstraintError, ReconciliationError) as error:
        print(error, file=sys.stderr)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
    return 0
