"""Command-line interface: ``python -m billwright JOB SOURCE [OUTPUT] [options]``.

A job's options are derived from its signature. Hooks, such as the model client, are specified as ``module:name``.
"""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from typing import Any

from billwright.errors import JobError
from billwright.jobs import JOBS, Job
from billwright.session import start_session
from billwright.sources.outputs import publish_table

_HOOKS = {
    "connect": "a function without arguments that gives the model client",
    "render": "a function from a PDF's bytes to its page images",
    "readers": "the PageReaders for PDFs",
    "settings": "the SupplierSettings, in place of the presets",
    "steps": "a mapping of supplier types to post-processing steps",
    "more": "a list of further extractors",
}
_FOLDERS = {
    "model": "the output folder of the training job",
    "work_list": "the output folder of a job that listed the pending files",
    "results": "the JSON lines that the batch service gave back",
}
_VALUE_TYPES = {
    int: int,
    int | None: int,
    float: float,
    float | None: float,
    Sequence[str]: str,
}


def _resolve_hook(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{name} cannot be loaded: {error}") from None


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_setting_groups(job: Job) -> dict[str, Any]:
    """Return the job's default settings dataclasses by parameter name. Their fields become CLI options."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if name in ("policy", "limits", "split")
    }


def _add_value_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    if annotation in _VALUE_TYPES:
        kwargs = {
            "type": _VALUE_TYPES[annotation],
            "nargs": "*" if annotation == Sequence[str] else None,
        }
        parser.add_argument(
            _to_flag(name), default=default, help="default: %(default)s", **kwargs
        )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        kwargs = {
            "required": parameter.default is parameter.empty,
            "default": argparse.SUPPRESS,
        }
        if name in _HOOKS:
            parser.add_argument(
                _to_flag(name),
                type=_resolve_hook,
                metavar="MODULE:NAME",
                help=_HOOKS[name],
                **kwargs,
            )
        elif name in _FOLDERS:
            parser.add_argument(
                _to_flag(name), metavar="FOLDER", help=_FOLDERS[name], **kwargs
            )
        else:
            _add_value_option(parser, name, parameter.annotation, parameter.default)
    for defaults in _get_setting_groups(job).values():
        for field in dataclasses.fields(defaults):
            _add_value_option(
                parser, field.name, field.type, getattr(defaults, field.name)
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="billwright", description="Spark jobs for supplier invoices."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="the folder of input tables, or the tree of files to ingest"
        )
        subparser.add_argument(
            "output",
            nargs="?",
            help="where to write; without it, the first rows are shown",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 if the job reports a failure."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("billwright").setLevel(logging.INFO)
    job = JOBS[name]
    try:
        for group, defaults in _get_setting_groups(job).items():
            options[group] = type(defaults)(
                *(options.pop(field.name) for field in dataclasses.fields(defaults))
            )
        spark = start_session(name)
        if "output" in inspect.signature(job).parameters:
            result = job(spark, output=output, **options)
        elif output is None:
            result = job(spark, **options)
        else:
            result = publish_table(job(spark, **options), output, "result")
    except JobError as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    if output is None:
        result.show()
    return 0
