"""Command-line interface: ``milepost JOB ROOT [options]``. Options map to the job's keyword-only arguments."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from functools import partial
from pathlib import Path
from typing import Any, get_args, get_origin

from milepost.plans.catalog import Job, discover_jobs
from milepost.session import build_session
from milepost.sources.csv_files import InputError
from milepost.sources.sinks import write_csv, write_table
from milepost.workspace import temporary_workspace

_WRITERS = {"parquet": write_table, "csv": write_csv}
_PREVIEW_ROWS = 20


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    job, root, output_path, output_format = (
        options.pop(name) for name in ("job", "root", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    spark = build_session(f"milepost {job.__name__}")
    try:
        with temporary_workspace(spark):
            result = job(spark, root, **options)
            if output_path:
                _WRITERS[output_format](result, output_path)
            else:
                result.show(_PREVIEW_ROWS, truncate=60)
    except (InputError, FileExistsError) as error:
        parser.exit(1, f"milepost: {error}\n")


def build_parser(
    jobs: Mapping[str, Job] | None = None,
    program: str = "milepost",
    description: str = "Report on the outputs of a transport model.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the job catalog."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("root", help="folder of the model outputs")
    subparser.add_argument(
        "--output",
        help="folder to write the result to; without it, the first rows are shown",
    )
    subparser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="format of --output"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )


def _argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    default = parameter.default
    if parameter.name.endswith(("_path", "folder")):
        # Required because jobs default to the temporary workspace, which is deleted when the command exits.
        return {"required": True, "help": "where the job writes"}
    if is_dataclass(annotation):
        help_text = f"TOML file with fields of {annotation.__name__}"
        return {
            "type": partial(_read_settings, annotation),
            "default": default,
            "metavar": "FILE",
            "help": help_text,
        }
    kwargs = {
        "type": next(iter(get_args(annotation)), annotation),
        "default": default,
        "help": "default: %(default)s",
    }
    return {**kwargs, "nargs": "+"} if get_origin(annotation) is Sequence else kwargs


def _read_settings[T](kind: type[T], path: str) -> T:
    try:
        return kind(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error
