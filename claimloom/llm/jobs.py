"""Job entry points that run the training-data operators with production settings.

Each job takes a SparkSession and a folder containing the ``documents``, ``labels``, ``pages`` or ``embeddings``
tables, and returns the operator's row-level results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from claimloom.llm.exact_dedup import find_exact_duplicates
from claimloom.llm.licences import LicenceModel
from claimloom.llm.mixing import MixResult, mix_sources
from claimloom.llm.packing import SequenceCapacity, chunk_documents, pack
from claimloom.llm.personal_data import KINDS, find_personal_data
from claimloom.llm.pivot_search import PivotIndex, quantize
from claimloom.llm.simhash import NearDedupResult, find_near_duplicates
from claimloom.llm.site_templates import extract_main_text
from claimloom.llm.token_files import TokenFiles
from claimloom.llm.tokens import Vocabulary
from claimloom.llm.toxicity import ToxicityModel
from claimloom.sources.storage import resolve_output_folder

SEQUENCE_CAPACITY = SequenceCapacity(tokens=1024, documents=256)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary, with id 2 as the end-of-document token."""
    return Vocabulary.named("byte_bpe_50k.json", end_id=2, folder=tokenizer_dir)


def build_standard_mix(documents: DataFrame) -> MixResult:
    """Build a mix of 1.5x the corpus size, with source weights cycling 3, 1, 2 and at most two copies per document."""
    return mix_sources(documents, weights=(3, 1, 2), budget=1.5, max_copies=2)


def find_standard_near_duplicates(documents: DataFrame) -> NearDedupResult:
    """Find near duplicates using SimHash over three-word shingles and a maximum Hamming distance of 2."""
    return find_near_duplicates(documents, shingle_words=3, max_distance=2)


def build_standard_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit ``SEQUENCE_CAPACITY``, with token ids and their CRC32 checksum."""
    chunks = chunk_documents(
        documents, load_standard_vocabulary(tokenizer_dir), SEQUENCE_CAPACITY
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation split. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_standard_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    train_labels = read_table(spark, folder, "labels").where(~is_held_out())
    return ToxicityModel.fit(read_table(spark, folder, "documents"), train_labels)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vec_id, excluding self-matches.

    Embeddings are quantized with a scale of 256.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return PivotIndex.build(vectors).neighbours(col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the number of clauses that indicate toxicity."""
    scores = train_standard_toxicity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    n_clauses = size("clauses").alias("n_clauses")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, n_clauses
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its source's target word count."""
    decisions = build_standard_mix(read_table(spark, folder, "documents")).decisions
    sampled_words = (col("copies") * col("size")).alias("taken")
    return decisions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "probability",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences of at most 1,024 tokens and return each chunk's position."""
    return pack(
        build_standard_chunks(
            read_table(spark, folder, "documents"), tokenizer_dir
        ).drop("ids"),
        SEQUENCE_CAPACITY,
    )


def token_shards(
    spark: SparkSession,
    folder: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Huffman-coded shards, then read them back and return one row per document."""
    token_files = TokenFiles(resolve_output_folder(spark, destination, "token-shards"))
    decoded = token_files.write(
        read_table(spark, folder, "documents"), load_standard_vocabulary(tokenizer_dir)
    ).read()
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring ASCII case."""
    decisions = find_exact_duplicates(
        read_table(spark, folder, "documents"), destination
    ).decisions
    return decisions.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum doc_id in its near-duplicate cluster."""
    decisions = find_standard_near_duplicates(
        read_table(spark, folder, "documents")
    ).decisions
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return decisions.select("doc_id", fingerprint, "component_id", "kept")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families detected in each document and the paragraphs where they appear."""
    documents = read_table(spark, folder, "documents")
    return LicenceModel.fit(documents).scan(documents)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all its spans as kind:start:end.

    Spans detected only from context have their kind prefixed with "likely_".
    """
    detections = find_personal_data(read_table(spark, folder, "documents")).spans(
        "doc_id"
    )
    base_spans = F.filter("spans", lambda span: ~span["discovered"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_span(span: Column) -> Column:
        kind = concat(when(span["discovered"], "likely_").otherwise(""), span["kind"])
        return concat_ws(":", kind, span["start"], span["end"])

    base_csv, all_csv = (
        array_join(transform(spans, format_span), ",")
        for spans in (base_spans, col("spans"))
    )
    digest = sha2(base_csv, 256).alias("base_sha256")
    return detections.select(
        "doc_id", *map(count_spans, KINDS), digest, all_csv.alias("spans")
    )
