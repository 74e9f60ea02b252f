"""Run any job from the command line. Flags are generated from the job's optional parameters."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from threatsift import plans
from threatsift.runtime import build_session
from threatsift.sources import exports

_RESULT_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path, "overwrite"),
    "json": exports.write_json_lines,
    "csv": exports.write_csv,
}
# Called from Python, a job trains its own models if none are given. The CLI requires the flag so
# that omitting it cannot silently change the model.
_EXPLICIT_ONLY_PARAMS = ("models_dir",)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions in `threatsift.plans` that take `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "threatsift", description="Security-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            required="output_dir" in _get_optional_params(job),
            help="the folder for outputs, reports, models and checkpoints",
        )
        subparser.add_argument(
            "--save-as",
            choices=_RESULT_WRITERS,
            help="write the result to OUTPUT_DIR/result",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, KEY=VALUE",
        )
        _add_flags(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.save_as and not args.output_dir:
        parser.error("--save-as needs --output-dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threatsift").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    try:
        result_df = args.job(spark, args.data_dir, **_build_kwargs(args.job, args))
    except FileNotFoundError as exc:
        parser.exit(1, f"threatsift: {exc}\n")
    if args.save_as:
        _RESULT_WRITERS[args.save_as](result_df, f"{args.output_dir}/result")
    elif args.show:
        result_df.show(args.show, truncate=60)


def _get_optional_params(target: Callable) -> dict[str, tuple[Any, Any]]:
    """Return the type and default of each optional job parameter or settings dataclass field."""
    type_hints = typing.get_type_hints(target)
    params = inspect.signature(target).parameters
    optional_params = [
        param for param in params.values() if param.default is not param.empty
    ]
    return {
        param.name: (type_hints[param.name], param.default) for param in optional_params
    }


def _add_flags(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, (hint, default) in _get_optional_params(target).items():
        flag = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(hint):
            _add_flags(parser, hint)
        elif hint is bool:
            parser.add_argument(flag, action="store_true")
        elif name != "output_dir":
            arg_type = (typing.get_args(hint) or (hint,))[0]
            parser.add_argument(
                flag,
                type=_utc_time if arg_type is datetime else arg_type,
                nargs="*" if typing.get_origin(hint) is tuple else None,
                default=default,
                required=name in _EXPLICIT_ONLY_PARAMS,
                help="default: %(default)s",
            )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for name, (hint, _) in _get_optional_params(target).items():
        if dataclasses.is_dataclass(hint):
            kwargs[name] = hint(**_build_kwargs(hint, args))
        else:
            value = getattr(args, name)
            kwargs[name] = tuple(value) if isinstance(value, list) else value
    return kwargs


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
