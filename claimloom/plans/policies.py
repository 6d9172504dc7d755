"""Indexing and searching the policy documents.

The searches take ``index``, a destination that ``build_policy_index`` has filled. Without it they first
index the documents themselves.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.metrics import Metrics
from claimloom.plans.periods import AS_OF
from claimloom.search import answers, hybrid, keyword, meaning, passages
from claimloom.search.index import IndexStore, open_index
from claimloom.sources.stage import Stage
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import PlanTables


def policy_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stage the policy documents as text files, and read them as one record per line that is not blank."""
    files = passages.to_document_files(
        PlanTables.from_folder(spark, data_dir).policy_docs
    )
    return passages.read_document_lines(
        Stage.replace(
            resolve_output_folder(spark, destination, "policies") / "documents", files
        )
    )


def policy_chunks(spark: SparkSession, data_dir: str, max_lines: int = 20) -> DataFrame:
    """Cut the policy documents into titled passages of bounded length."""
    return passages.split_passages(
        PlanTables.from_folder(spark, data_dir).policy_docs.drop("category"), max_lines
    )


def build_policy_index(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stage the policy documents, replace the stored search index with theirs, and list its entries."""
    documents = PlanTables.from_folder(spark, data_dir).policy_docs
    root = resolve_output_folder(spark, destination, "policies")
    stage = Stage.replace(root / "documents", passages.to_document_files(documents))
    return (
        IndexStore(root)
        .replace(passages.read_staged_documents(stage, documents))
        .entries()
    )


def policy_search(
    spark: SparkSession, data_dir: str, index: str | None = None, k: int = 5
) -> DataFrame:
    """Retrieve the top ``k`` policy passages for each question using keyword search."""
    tables = PlanTables.from_folder(spark, data_dir)
    return keyword.search(
        open_index(spark, tables, index), tables.policy_questions, k
    ).drop("text")


def policy_search_by_meaning(
    spark: SparkSession, data_dir: str, index: str | None = None, k: int = 5
) -> DataFrame:
    """Retrieve the top ``k`` policy passages for each question using semantic search, even without shared keywords."""
    tables = PlanTables.from_folder(spark, data_dir)
    return meaning.semantic_search(
        open_index(spark, tables, index), tables.policy_questions, k
    )


def policy_search_hybrid(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    k: int = 5,
    keyword_weight: float = 0.5,
) -> DataFrame:
    """Retrieve the top ``k`` policy passages for each question using hybrid keyword and semantic search."""
    tables = PlanTables.from_folder(spark, data_dir)
    return hybrid.hybrid_search(
        open_index(spark, tables, index), tables.policy_questions, k, keyword_weight
    )


def attach_policy_context(
    spark: SparkSession, data_dir: str, index: str | None = None, k: int = 3
) -> DataFrame:
    """Report pharmacy spend by drug class, with the policy passages relevant to each class."""
    tables = PlanTables.from_folder(spark, data_dir)
    spend = Metrics(tables).query(["total_pharmacy_spend"], by=["drug_class"])
    return keyword.attach_passages(
        spend, "drug_class", open_index(spark, tables, index), k
    )


def answer_questions_in_batch(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    k: int = 3,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Answer every question from the measures, the policies or both, and cite the evidence."""
    tables = PlanTables.from_folder(spark, data_dir)
    metrics = Metrics(tables, as_of=as_of)
    policy_index = open_index(spark, tables, index)
    return answers.answer_questions(
        tables.policy_questions, metrics, policy_index, tables.measure_terms, k
    )
