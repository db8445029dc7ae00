"""Run any job in ``tallyloom.plans`` from the command line, exposing its keyword arguments as CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tallyloom.plans import (
    extracts,
    forecasts,
    loads,
    maintenance,
    reports,
    series,
    streams,
    training,
)
from tallyloom.session import build_session

MAX_DISPLAY_ROWS = 50
SALES_MODULES = (
    extracts,
    loads,
    maintenance,
    reports,
    series,
    training,
    forecasts,
    streams,
)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = SALES_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("folder")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)

    result_df = job(build_session(f"tallyloom {job.__name__}"), data_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser(
    modules: Sequence[ModuleType] = SALES_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs(modules):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=description
        )
        _, dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(
            "folder", metavar=dir_param.name.upper(), help="a folder of Parquet tables"
        )
        for name, annotation, option_kwargs in _iter_options(option_params):
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                **option_kwargs,
                **_get_argparse_kwargs(annotation),
            )
        subparser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def jobs(
    modules: Sequence[ModuleType] = SALES_MODULES,
) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in ``modules`` that take a ``spark`` parameter and return a DataFrame."""
    for module in modules:
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(member)
                if (
                    "spark" in signature.parameters
                    and signature.return_annotation is DataFrame
                ):
                    yield member


def _iter_options(
    params: Sequence[inspect.Parameter],
) -> Iterator[tuple[str, object, dict]]:
    """Yield each option's name, type and default/required kwargs. Typed ``**kwargs`` expand to one option per field."""
    for param in params:
        if param.kind is param.VAR_KEYWORD:
            type_hints = get_type_hints(*get_args(param.annotation))
            yield from (
                (name, annotation, {"default": argparse.SUPPRESS})
                for name, annotation in type_hints.items()
            )
        elif param.default is param.empty:
            yield param.name, param.annotation, {"required": True}
        else:
            yield param.name, param.annotation, {"default": param.default}


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes pairs written NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` kwargs for an option with the given type annotation."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "*"}
    if get_origin(annotation) is Mapping:
        return {"action": _StorePairs, "nargs": "+", "metavar": "NAME=VALUE"}
    return {"type": annotation}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
