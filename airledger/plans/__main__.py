"""Run a built-in query on a folder of tables, and show or save its result."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from airledger.plans import catalog

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_keyword_types(query: Callable) -> dict[str, type]:
    """Return the type annotation of each keyword-only argument, including those declared through ``**kwargs``."""
    types = {}
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            types[name] = parameter.annotation
        elif parameter.kind is parameter.VAR_KEYWORD:
            types |= get_args(parameter.annotation)[0].__annotations__
    return types


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m airledger.plans", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(catalog().items()):
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("tables", help="the folder of Parquet tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for keyword, annotation in _get_keyword_types(query).items():
            option = f"--{keyword.replace('_', '-')}"
            value_type = (get_args(annotation) or [annotation])[0]
            if value_type is bool:
                subparser.add_argument(option, action="store_true")
            elif value_type in _PARSERS:
                nargs = "+" if get_origin(annotation) is Sequence else None
                subparser.add_argument(
                    option,
                    type=_PARSERS[value_type],
                    nargs=nargs,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, passing its options as keyword arguments."""
    args = vars(_build_parser().parse_args(argv))
    query = args.pop("query")
    save_path = args.pop("save")
    result_df = query(
        SparkSession.builder.appName(f"airledger {query.__name__}").getOrCreate(),
        **args,
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
