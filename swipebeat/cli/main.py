"""Build the argument parser from the command functions and run the selected command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from swipebeat.cli import cards, music, queries, social
from swipebeat.session import build_session

COMMANDS = [*cards.COMMANDS, *music.COMMANDS, *social.COMMANDS, *queries.COMMANDS]

OPTION_HELP = {
    "activity": "headerless CSV of user, time, song and yyyyMMdd date",
    "chart_date": "the date to publish, yyyy-MM-dd",
    "clicks": "headerless CSV of notification, user and yyyyMMdd date",
    "cluster_by": "the features of a play that cohorts are formed by",
    "cut_off": "learn from the plays before this date, yyyy-MM-dd",
    "data": "folder of raw Parquet tables",
    "database": "JSON file that names the source tables card_member and member_score",
    "echo_rows": "print up to this many verdicts of each batch",
    "every": "seconds between batches; without it, process what has arrived and stop",
    "export": "folder to write the verdicts to as JSON lines",
    "feature_set": "columns to learn from, as [text column:]column,column; one may be word",
    "feature_sets": "several such sets joined by /, as in word/description:word,link_color",
    "feed": "folder of message files, or kafka://host:port/topic[?option=value&option=value]",
    "first_date": "first chart date, yyyy-MM-dd",
    "flat": "give recent plays no more weight than earlier ones",
    "gap_seconds": "a gap this long ends a run of transactions or plays",
    "incremental": "rebuild only the cards with new transactions",
    "k": "number of cohorts",
    "last_date": "last chart date, yyyy-MM-dd",
    "length": "places in each chart or list",
    "max_km_per_second": "travel above this speed is fraud",
    "merge": "also upsert the verdicts into the history",
    "messages": "folder of message files",
    "min_messages": "shortest run of transactions to report",
    "min_score": "a credit score below this is fraud",
    "model": "folder of the saved model",
    "multiline": "allow line breaks inside quoted fields",
    "name": "a name that list-queries prints",
    "notification_artists": "headerless CSV of notification and artist",
    "output": "folder to write to",
    "sigmas": "standard deviations between a card's mean amount and its limit",
    "song_artists": "headerless CSV of song and artist",
    "source": "input file or folder",
    "stop_at_gap": "keep a song out of later charts once it has had too few plays",
    "store": "root folder of the stored tables",
    "transactions": "genuine transactions that a card's limit is based on",
    "whole_days": "measure time in whole days instead of day-parts",
    "window_days": "days before a chart that its trends are measured over",
}


def _date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date written yyyy-MM-dd"
        ) from None


_CONVERTERS = {int: int, float: float, float | None: float, date: _date}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="swipebeat")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that schedulers see a non-zero exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swipebeat").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session(f"swipebeat {command.__name__}")
    command(**options)


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    for parameter in inspect.signature(command).parameters.values():
        if parameter.name == "spark":
            continue
        flag = "--" + parameter.name.replace("_", "-")
        help_text = OPTION_HELP[parameter.name]
        converter = _CONVERTERS.get(parameter.annotation, str)
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True, help=help_text)
        else:
            help_text += "" if parameter.default is None else " (default: %(default)s)"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
