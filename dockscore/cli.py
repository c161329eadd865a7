"""Run a job on a folder of ERP tables, and print or write its result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import UTC, date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from dockscore.jobs import AREAS, JOBS
from dockscore.session import build_session
from dockscore.sources.schemas import SourceTable
from dockscore.sources.tables import ErpTables


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(describe_job(JOBS[args.job]) if args.job else list_jobs())
        return
    try:
        options = parse_job_options(JOBS[args.job], args.options)
    except ValueError as exc:
        parser.error(str(exc))
    if args.mapping and JOBS[args.job] in AREAS["streaming"]:
        parser.error("streams read their tables under the declared names only")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log = logging.getLogger("dockscore")
    log.setLevel(logging.INFO)
    if "settings" in options:
        log.info(
            "running %s with as_of=%s", args.job, options["settings"].as_of.isoformat()
        )
    spark = build_session(args.master)
    source = args.source
    if args.mapping:
        mapping = {
            table: SourceTable(**names)
            for table, names in json.loads(args.mapping.read_text("utf-8")).items()
        }
        source = ErpTables.from_folder(spark, source, mapping=mapping)
    result = JOBS[args.job](spark, source, **options)
    if args.result:
        result.write.format(args.format).option("header", True).option(
            "escape", '"'
        ).save(args.result)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockscore", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    list_parser = commands.add_parser(
        "list", help="list the jobs, or describe one with its options"
    )
    list_parser.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "source", help="folder that holds <table>.parquet for each source table"
    )
    run.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="settings and job options, such as as_of=now",
    )
    run.add_argument(
        "--mapping",
        type=Path,
        metavar="FILE",
        help="JSON with the ERP's own table and column names",
    )
    run.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the result to this new folder instead of printing it",
    )
    run.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "csv", "json"],
        help="of --result",
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    run.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    return parser


def list_jobs() -> str:
    width = max(map(len, JOBS))
    return "\n\n".join(
        "\n".join(
            [
                area,
                *[
                    f"  {job.__name__:{width}}  {inspect.getdoc(job).splitlines()[0]}"
                    for job in jobs
                ],
            ]
        )
        for area, jobs in AREAS.items()
    )


def describe_job(job: Callable) -> str:
    defaults = [
        f"  {name}={_as_text(default)}"
        for name, (_, _, default) in _get_option_specs(job).items()
    ]
    return "\n".join(
        [inspect.getdoc(job), "", "Options and their defaults:", *defaults]
    )


def parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs. Each name is a job parameter or a field of a dataclass parameter."""
    specs = _get_option_specs(job)
    parameters = inspect.signature(job).parameters
    options: dict[str, object] = {}
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if not separator or name not in specs:
            raise ValueError(
                f"{job.__name__} has no option {assignment!r}; see 'dockscore list {job.__name__}'"
            )
        parent, option_type, _ = specs[name]
        try:
            value = _parse_option_value(text, option_type)
        except (KeyError, ValueError):
            raise ValueError(f"{text!r} is not a valid value for {name}") from None
        if parent:
            options[parent] = replace(
                options.get(parent, parameters[parent].default), **{name: value}
            )
        else:
            options[name] = value
    return options


def _get_option_specs(job: Callable) -> dict[str, tuple[str | None, type, object]]:
    """Map each option name to its parent dataclass parameter (or None), its type and its default."""
    specs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if is_dataclass(default):
            fields = get_type_hints(type(default))
            specs |= {
                field: (name, field_type, getattr(default, field))
                for field, field_type in fields.items()
            }
        elif default is not parameter.empty:
            specs[name] = (None, get_type_hints(job)[name], default)
    return specs


def _parse_option_value(text: str, kind: type) -> object:
    if get_origin(kind) is UnionType:
        return (
            _parse_option_value(
                text, next(arg for arg in get_args(kind) if arg is not NoneType)
            )
            if text
            else None
        )
    if get_origin(kind) is tuple:
        return tuple(
            _parse_option_value(part, get_args(kind)[0])
            for part in text.split(",")
            if part
        )
    if kind is bool:
        return {"true": True, "false": False}[text.lower()]
    if kind is datetime and text == "now":
        return datetime.now(UTC).replace(microsecond=0)
    return kind.fromisoformat(text) if kind in (date, datetime) else kind(text)


def _as_text(value: object) -> str:
    if isinstance(value, tuple):
        return ",".join(map(_as_text, value))
    return (
        ""
        if value is None
        else value.isoformat() if isinstance(value, date) else str(value)
    )
