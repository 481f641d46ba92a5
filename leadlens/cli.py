"""Command-line interface: ``python -m leadlens <job> --option value``. Options map to the job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import io
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadlens.models.boosting import TreeGrid
from leadlens.models.conversion import NetworkSettings
from leadlens.models.schedule import Schedule
from leadlens.models.tree_training import TreeSettings
from leadlens.operators.corpus import Vocabulary
from leadlens.operators.taxonomy import Taxonomy
from leadlens.operators.tokens import TokenIndex
from leadlens.plans import (
    behaviour,
    domains,
    encoding,
    evaluation,
    ingest,
    live_rooms,
    networks,
    packed,
    photos,
    reports,
    small_models,
    texts,
    trees,
    users,
)
from leadlens.sources import storage
from leadlens.sources.text_files import read_term_list
from leadlens.streaming import activity, scoring, web
from leadlens.streaming.feeds import Feed

JOB_MODULES = (
    *(
        ingest,
        users,
        behaviour,
        encoding,
        packed,
        trees,
        networks,
        small_models,
        evaluation,
    ),
    *(domains, live_rooms, reports, texts, photos),
    *(activity, scoring, web),
)


class _OptionKind(NamedTuple):
    hint: str
    read: Callable[[SparkSession, str], Any]


def _json_settings_option(settings_class: type) -> _OptionKind:
    return _OptionKind("JSON", lambda spark, text: settings_class(**json.loads(text)))


def _candidates(spark: SparkSession, text: str) -> dict[str, NetworkSettings]:
    return {
        name: NetworkSettings(**settings) for name, settings in json.loads(text).items()
    }


def _feed(spark: SparkSession, text: str) -> Feed:
    return Feed(**json.loads(text)) if text.startswith("{") else Feed(text)


# Maps a parameter's type annotation to the option's metavar and parser.
_OPTION_TYPES = {
    "str": _OptionKind("TEXT", lambda spark, text: text),
    "int": _OptionKind("N", lambda spark, text: int(text)),
    "float": _OptionKind("X", lambda spark, text: float(text)),
    "bool": _OptionKind("true|false", lambda spark, text: json.loads(text)),
    "date": _OptionKind("YYYY-MM-DD", lambda spark, text: date.fromisoformat(text)),
    "Sequence[str]": _OptionKind(
        "A,B", lambda spark, text: [name for name in text.split(",") if name]
    ),
    "Sequence[int]": _OptionKind(
        "N,N", lambda spark, text: list(map(int, text.split(",")))
    ),
    "Sequence[date]": _OptionKind(
        "DATE,DATE", lambda spark, text: list(map(date.fromisoformat, text.split(",")))
    ),
    "StructType": _OptionKind(
        "'NAME TYPE, ...'", lambda spark, text: StructType.fromDDL(text)
    ),
    "DataFrame": _OptionKind("PARQUET", lambda spark, text: spark.read.parquet(text)),
    "np.ndarray": _OptionKind(
        "FILE.npy",
        lambda spark, text: np.load(io.BytesIO(storage.read_bytes(spark, text))),
    ),
    "ClientFactory": _OptionKind(
        "MODULE:FUNCTION", lambda spark, text: pkgutil.resolve_name(text)
    ),
    "Taxonomy": _OptionKind(
        "FILE", lambda spark, text: Taxonomy.from_table(read_term_list(spark, text))
    ),
    "TokenIndex": _OptionKind("FOLDER", TokenIndex.load),
    "Vocabulary": _OptionKind("FILE.json", Vocabulary.load),
    "Feed": _OptionKind("FOLDER|JSON", _feed),
    "NetworkSettings": _json_settings_option(NetworkSettings),
    "Mapping[str, NetworkSettings]": _OptionKind("JSON", _candidates),
    "Schedule": _json_settings_option(Schedule),
    "TreeGrid": _json_settings_option(TreeGrid),
    "TreeSettings": _json_settings_option(TreeSettings),
}


def _get_job_options(job: Callable) -> dict[inspect.Parameter, _OptionKind | None]:
    _, *parameters = inspect.signature(job).parameters.values()
    return {
        parameter: _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        for parameter in parameters
    }


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that return a DataFrame and whose parameters the CLI can parse."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
        and all(_get_job_options(function).values())
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter, option_type in _get_job_options(job).items():
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            )
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option, metavar=option_type.hint, required=required, help=help_text
            )
        subparser.add_argument(
            "--result",
            metavar="PARQUET",
            help="write the result to this new path, not the screen",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job specified on the command line, then show its result or write it to Parquet."""
    args = vars(_build_parser(modules).parse_args(argv))
    job = args["job"]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("leadlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"leadlens {job.__name__}").getOrCreate()
    job_kwargs = {
        parameter.name: option_type.read(spark, args[parameter.name])
        for parameter, option_type in _get_job_options(job).items()
        if args[parameter.name] is not None
    }
    result = job(spark, **job_kwargs)
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show(truncate=40)
