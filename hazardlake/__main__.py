"""Run a job from the command line: `python -m hazardlake JOB DATA_DIR`."""

import argparse
import difflib
import inspect
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException

from hazardlake.jobs import JOBS, JOBS_BY_AREA
from hazardlake.session import build_session


def format_job_list() -> str:
    lines = []
    for area, jobs in JOBS_BY_AREA.items():
        lines += [
            f"\n{area}:",
            *(
                f"  {job.__name__:<31}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m hazardlake",
        epilog=format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", help="one of the jobs listed below")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "--lake", help="the lakehouse folder, for jobs that write (default: a new one)"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the moment to report on; UTC unless stated",
    )
    parser.add_argument(
        "--secret-variable",
        help="the environment variable with the API key, for jobs that mask it",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    parser.add_argument("--master", help="the Spark master (default: as configured)")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_arg_parser()
    args = parser.parse_args(argv)
    if args.job not in JOBS:
        matches = difflib.get_close_matches(args.job, JOBS, n=1)
        parser.error(
            f"there is no job {args.job}; "
            + (f"did you mean {matches[0]}?" if matches else "see --help")
        )
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    if "secret" in parameters and not args.secret_variable:
        parser.error(
            f"{args.job} writes diagnostics, so it needs --secret-variable to mask the API key in them"
        )
    if args.secret_variable and args.secret_variable not in os.environ:
        parser.error(f"the environment variable {args.secret_variable} is not set")

    alarms = []
    job_kwargs = {"alarm": alarms.append} if "alarm" in parameters else {}
    for flag, parameter, value in (
        ("--lake", "lake_dir", args.lake),
        ("--as-of", "as_of", args.as_of),
        ("--secret-variable", "secret", os.environ.get(args.secret_variable or "")),
    ):
        if value is None:
            continue
        if parameter not in parameters:
            parser.error(f"{args.job} does not take {flag}")
        job_kwargs[parameter] = value

    try:
        result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)
    except AnalysisException as error:
        parser.exit(1, f"{args.job}: {error.getMessage()}\n")
    if alarms:
        parser.exit(1, "".join(f"{args.job}: {alarm}\n" for alarm in alarms))


if __name__ == "__main__":
    main()
