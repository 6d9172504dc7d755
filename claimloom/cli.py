"""Command-line interface: run jobs, generate or load datasets, query metrics, answer questions and run SQL."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.ingest.loading import count_loaded_rows, load_plan_tables
from claimloom.metrics import (
    HEALTH_PLAN,
    Between,
    Metrics,
    Model,
    ModelError,
    load_model,
)
from claimloom.plans import JOBS
from claimloom.schemas import POLICY_QUESTIONS
from claimloom.search.answers import answer_questions
from claimloom.search.index import IndexStore, open_index
from claimloom.search.passages import read_staged_documents
from claimloom.search.reports import answer_from_reports
from claimloom.session import build_session
from claimloom.sources.csv_export import export_name
from claimloom.sources.stage import Stage
from claimloom.sources.storage import Folder, latest
from claimloom.sources.tables import PlanTables
from claimloom.sources.warehouse import Warehouse
from claimloom.synthetic.dataset import build_dataset


def generate(
    spark: SparkSession,
    members: int,
    destination: str,
    seed: int = 0,
    single_file: bool = False,
    mixed: bool = False,
) -> DataFrame:
    """Generate a synthetic dataset of any size in <destination>/tables, with CSV files in <destination>/export."""
    return build_dataset(
        Folder(spark, destination), members, seed, single_file=single_file, mixed=mixed
    )


def load(
    spark: SparkSession, csv_dir: str, destination: str, namespace: str = "claimloom"
) -> DataFrame:
    """Load the four files or folders <csv-dir>/<table>.csv into typed tables, skipping malformed lines."""
    source = latest(Folder(spark, csv_dir))
    warehouse = Warehouse(Folder(spark, destination), namespace)
    return count_loaded_rows(
        load_plan_tables(
            warehouse, lambda spec: Stage(source / export_name(spec)).lines()
        )
    )


def index(spark: SparkSession, text_dir: str, destination: str) -> DataFrame:
    """Build a search index from a folder of text files, and list the document id of each file."""
    documents = read_staged_documents(Stage(Folder(spark, text_dir)))
    IndexStore(Folder(spark, destination)).replace(documents)
    return documents.select("doc_id", "file_name")


def metrics(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Sequence[str] = (),
    order_by: str = "",
    limit: int | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute measures by dimensions. A filter is name=value, name=a|b, name=low..high, or name= for null."""
    filters = dict(map(_parse_filter, where))
    sort_keys = order_by.split(",") if order_by else ()
    return _load_metrics(spark, data_dir, model).query(
        measures, by, filters, sort_keys, limit
    )


def fields(spark: SparkSession, model: str | None = None) -> DataFrame:
    """List the available measures, dimensions and verified queries with their synonyms."""
    semantic_model = _model(model)
    fields_by_kind = {
        "measure": semantic_model.measures,
        "dimension": semantic_model.dimensions,
        "verified": semantic_model.verified_queries,
    }
    rows = [
        (kind, item.name, ", ".join(item.synonyms))
        for kind, items in fields_by_kind.items()
        for item in items
    ]
    return spark.createDataFrame(rows, "kind string, name string, also_known_as string")


def verified(
    spark: SparkSession,
    data_dir: str,
    name: str,
    model: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run one of the model's verified queries, given its name or its question."""
    return _load_metrics(spark, data_dir, model, as_of).verified(name)


def reports(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str],
    model: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Answer questions using only the verified reports, and decline out-of-scope questions."""
    questions_df = spark.createDataFrame(
        list(enumerate(questions, start=1)), "question_id long, text string"
    )
    return answer_from_reports(
        questions_df, _load_metrics(spark, data_dir, model, as_of)
    ).orderBy("question_id", "row_no")


def sql(
    spark: SparkSession, data_dir: str, statement: str, model: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement over the model's tables."""
    return _load_metrics(spark, data_dir, model).sql(statement)


def ask(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str],
    index: str | None = None,
    model: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Answer questions from the measures and the policy documents."""
    rows = [
        (question_id, text, None) for question_id, text in enumerate(questions, start=1)
    ]
    questions_df = spark.createDataFrame(rows, POLICY_QUESTIONS.schema)
    policy_index = open_index(spark, PlanTables.from_folder(spark, data_dir), index)
    answers = answer_questions(
        questions_df, _load_metrics(spark, data_dir, model, as_of), policy_index
    )
    return answers.orderBy("question_id", "evidence_no")


_TOOL_COMMANDS = (generate, load, index, metrics, fields, verified, reports, sql, ask)
COMMANDS = {**{command.__name__: command for command in _TOOL_COMMANDS}, **JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Health-plan analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command).splitlines()[0]
        _add_options(
            subparsers.add_parser(
                name, help=summary.replace("%", "%%"), description=summary
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    command, master, output, num_rows = (
        options.pop(name) for name in ("command", "master", "output", "rows")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    try:
        result = COMMANDS[command](build_session(master), **options)
    except ModelError as error:
        parser.error(str(error))
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)


def _add_options(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each command parameter after the Spark session, plus the common options."""
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        required = parameter.default is parameter.empty
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        parser.add_argument(
            flag,
            type=date.fromisoformat if arg_type is date else arg_type,
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default in (None, (), "")
                else "default: %(default)s"
            ),
        )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to show otherwise (default: 100)",
    )


def _model(path: str | None) -> Model:
    return load_model(path) if path else HEALTH_PLAN


def _load_metrics(
    spark: SparkSession, data_dir: str, model: str | None, as_of: date | None = None
) -> Metrics:
    return Metrics(PlanTables.from_folder(spark, data_dir), _model(model), as_of)


def _parse_filter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ModelError(f"A filter has the form name=value, unlike {text!r}")
    if ".." in value:
        low, _, high = value.partition("..")
        return name, Between(low or None, high or None)
    return name, value.split("|") if value else None
