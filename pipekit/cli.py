"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pipekit.jobs import (
    exports,
    payments,
    records,
    rides,
    scores,
    sensors,
    sketches,
    sql,
    words,
)
from pipekit.operators.tokenization import HmacTokenizer, Tokenizer
from pipekit.plans.catalog import named_queries
from pipekit.session import build_session, single_machine_settings
from pipekit.sources.files import FORMATS, write_files
from pipekit.sources.storage import read_text_file
from pipekit.streaming.run import StreamRun, Until

_PREVIEW_ROWS = 20
# Help text for shared parameters. Job-specific parameters are documented in each job's docstring.
_SHARED_HELP = {
    "subscription": "the topic to read: a folder, or kafka://servers/name.",
    "input_pattern": "a file, a folder or a pattern such as 'exports/*.csv'.",
    "output": "the folder for the results.",
    "dead_letters": "the folder for the records that cannot be used, each with its reason.",
    "table": "a catalog table, as dataset.table.",
    "table_folder": "the folder of the table that the job keeps.",
    "error_topic": "the topic for bad readings.",
    "threshold": "a reading below this pressure is bad.",
    "gap_seconds": "a pause of this length ends a session.",
    "allowed_delay": "how many seconds a window waits for late rows.",
}


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of tables."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}; use one of {', '.join(sorted(queries))}"
        )
    return queries[name].run(spark, data_dir)


JOBS = (
    query,
    words.count_words_in_files,
    words.write_word_report,
    words.update_word_counts,
    words.count_words_per_window,
    words.track_frequent_words,
    rides.store_ride_records,
    rides.store_ride_revenue,
    rides.count_points_per_window,
    rides.keep_run_rate,
    rides.read_run_rate,
    rides.load_discounts,
    rides.price_discounted_rides,
    rides.convert_fares_to_currencies,
    rides.convert_fares_at_window_rate,
    rides.pair_rides,
    rides.emit_ride_panes,
    rides.keep_ride_states,
    rides.relay_rides,
    rides.report_positions,
    sql.run_statement,
    sketches.sketch_rides,
    sketches.estimate_rides,
    sensors.monitor_sensors,
    sensors.store_sensor_history,
    sensors.store_on_time_means,
    sensors.repair_means,
    sensors.read_repaired_means,
    sensors.publish_bad_readings,
    sensors.alert_on_negative_pressure,
    sensors.sort_readings,
    sensors.sort_archive,
    sensors.drop_redeliveries,
    sensors.publish_readings_in_bulk,
    sensors.publish_readings_live,
    scores.total_player_sessions,
    scores.subtotal_score_panes,
    scores.keep_leaderboard,
    scores.read_leaderboard,
    scores.keep_window_means,
    scores.read_window_means,
    records.convert_files,
    records.replay_dead_letters,
    records.apply_delivery,
    payments.convert_payments,
    exports.export_table,
    exports.export_lines,
    exports.load_into_table,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = (single_machine_settings(args.cores) if args.cores else {}) | dict(
        args.conf
    )
    spark = SparkSession.getActiveSession() or build_session(
        f"pipekit {args.command}", spark_conf
    )
    for statement in args.setup_sql:
        spark.sql(statement)
    job_kwargs = {
        p.name: (
            _tokenizer(spark, args) if p.name == "tokenizer" else getattr(args, p.name)
        )
        for p in _get_job_parameters(args.job)
    }
    if _is_streaming(args.job):
        with StreamRun(
            spark, args.checkpoint, args.until, dict(args.limit), args.interval_seconds
        ) as run:
            args.job(run, **job_kwargs)
        _print_counts(run.counters)
        return
    result = args.job(spark, **job_kwargs)
    if isinstance(result, DataFrame) and args.save_to:
        write_files(result, args.save_to, args.save_as)
    elif isinstance(result, DataFrame):
        result.show(_PREVIEW_ROWS)
    elif isinstance(result, records.Tally):
        _print_counts(result._asdict())
    elif result is not None:
        print(*result, sep="\n")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="pipekit", description="Batch and streaming data jobs on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine, with settings that suit small data",
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_make_pair_parser(str),
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--setup-sql",
        action="append",
        default=[],
        metavar="STATEMENT",
        help="runs before the job, for instance to declare a table when there is no metastore",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        description, parameter_help = _split_docstring(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser,
                parameter,
                (_SHARED_HELP | parameter_help).get(parameter.name, ""),
            )
        if _is_streaming(job):
            _add_run_options(subparser)
        elif inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to",
                metavar="FOLDER",
                help="store the result instead of showing its start",
            )
            subparser.add_argument("--save-as", choices=FORMATS, default="PARQUET")
    return parser


def _print_counts(counts: Mapping[str, int]) -> None:
    for name, total in sorted(counts.items()):
        print(f"{name}: {total}")


def _split_docstring(job: Callable) -> tuple[str, dict[str, str]]:
    """Split a job's docstring into its description and per-parameter help text."""
    description, *entries = re.split(
        r"^:param (\w+):", inspect.getdoc(job), flags=re.MULTILINE
    )
    return description, dict(zip(entries[::2], entries[1::2]))


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(entry.run)}"
        for name, entry in named_queries().items()
    )
    return "\n".join(["queries:", *entries])


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _is_streaming(job: Callable) -> bool:
    return "run" in inspect.signature(job).parameters


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _seconds_or_none(text: str) -> float | None:
    return None if text == "none" else float(text)


def _make_pair_parser(convert: Callable[[str], object]) -> Callable[[str], tuple]:
    def parse_pair(text: str) -> tuple:
        name, value = text.split("=", 1)
        return name, convert(value)

    return parse_pair


_OPTION_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    float | None: {"type": _seconds_or_none, "metavar": "SECONDS|none"},
    bool: {"action": argparse.BooleanOptionalAction},
    bool | None: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Sequence[tuple[str, float]]: {
        "nargs": "+",
        "type": _make_pair_parser(float),
        "metavar": "NAME=NUMBER",
    },
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    is_required = parameter.default is inspect.Parameter.empty
    if parameter.name == "tokenizer":
        group = subparser.add_mutually_exclusive_group(required=is_required)
        group.add_argument(
            "--tokenize",
            nargs="+",
            metavar="FIELD",
            help="replace these fields by keyed hashes",
        )
        group.add_argument(
            "--tokenizer",
            metavar="MODULE:FUNCTION",
            help="call a tokenizer of your own",
        )
        subparser.add_argument("--secret-file", help="holds the key for --tokenize")
        return
    default = None if is_required else parameter.default
    subparser.add_argument(
        f"--{_to_kebab_case(parameter.name)}",
        required=is_required,
        default=default,
        help=help_text if default is None else f"{help_text} (default: %(default)r)",
        **_OPTION_BY_TYPE[parameter.annotation],
    )


def _add_run_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("streaming")
    group.add_argument(
        "--checkpoint",
        required=True,
        help="a later run with the same folder resumes this one",
    )
    group.add_argument(
        "--until",
        type=Until,
        choices=list(Until),
        default=Until.STOPPED,
        help="when the run ends",
    )
    group.add_argument(
        "--interval-seconds",
        type=int,
        default=10,
        help="the time between micro-batches",
    )
    group.add_argument(
        "--limit",
        action="append",
        type=_make_pair_parser(int),
        default=[],
        metavar="OPTION=N",
        help="bounds a micro-batch, such as maxFilesPerTrigger=100",
    )


def _tokenizer(spark: SparkSession, args: argparse.Namespace) -> Tokenizer | None:
    if args.tokenizer:
        return pkgutil.resolve_name(args.tokenizer)
    if not args.tokenize:
        return None
    if not args.secret_file:
        raise ValueError("--tokenize needs a --secret-file")
    return HmacTokenizer(
        args.tokenize, read_text_file(spark, args.secret_file).strip().encode()
    )
