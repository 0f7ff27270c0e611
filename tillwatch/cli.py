"""Command-line interface that exposes each plan as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_RULES, RiskRules
from tillwatch.plans import (
    alerts,
    anomalies,
    charts,
    dashboard,
    defects,
    evaluation,
    ingest,
    live,
    release,
    risk,
    scoring,
    training,
)
from tillwatch.session import build_session
from tillwatch.sources.tables import DataFolder
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.runner import Pace

Plan = Callable[..., DataFrame]

_MODULES = (
    ingest,
    scoring,
    training,
    evaluation,
    release,
    anomalies,
    alerts,
    risk,
    defects,
    charts,
    dashboard,
    live,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = spark or build_session()
    plan = PLANS[args.plan]
    result = plan(
        spark,
        *[
            _resolve_argument(parameter.name, args, spark)
            for parameter in _get_plan_parameters(plan)
        ],
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show)


def _get_plan_parameters(plan: Plan) -> list[inspect.Parameter]:
    """Return the plan's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(plan).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwatch", description="Return-fraud and product-defect analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to this new folder, as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="without --output, print this many",
        )
        for parameter in _get_plan_parameters(plan):
            _add_options(subparser, parameter)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def add_option(name: str, default: object) -> None:
        kwargs = (
            {"action": "store_true"}
            if default is False
            else {"type": str if default is None else type(default)}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **kwargs,
            default=default,
            help=f"default: {default}",
        )

    if parameter.name == "data_dir":
        parser.add_argument("data_dir", help="a data folder or a warehouse")
        for input_name in "transactions", "fraud-model", "anomaly-model":
            parser.add_argument(
                f"--{input_name}",
                metavar="TABLE",
                help="use this table of the folder, or this full path",
            )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.name == "warehouse":
        parser.add_argument(
            "--warehouse",
            metavar="FOLDER",
            help="where to keep the tables; default: scratch space",
        )
        add_option("namespace", "retail")
        add_option("partition_days", Warehouse.partition_days)
        add_option("key_buckets", Warehouse.key_buckets)
    elif parameter.name == "rules":
        for name, threshold in vars(DEFAULT_RULES).items():
            add_option(name, threshold)
    elif parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        parser.add_argument(
            "--interval",
            help='keep running and look for files this often, such as "1 minute"',
        )
    else:
        add_option(parameter.name, parameter.default)


def _resolve_argument(
    name: str, args: argparse.Namespace, spark: SparkSession
) -> object:
    if name == "data_dir":
        return DataFolder(
            args.data_dir, args.transactions, args.fraud_model, args.anomaly_model
        )
    if name == "warehouse" and args.warehouse:
        return Warehouse(
            spark, args.namespace, args.warehouse, args.partition_days, args.key_buckets
        )
    if name == "rules":
        return RiskRules(
            args.fraud_prob_limit, args.anomaly_score_limit, args.anomalous_score
        )
    if name == "pace":
        return Pace(args.files_per_batch, args.interval)
    return getattr(args, name)
