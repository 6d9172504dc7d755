"""Near-duplicate detection using SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Documents with identical fingerprints are aggregated map-side before comparison, so any number of duplicates
becomes a single row in the join and a single node in the graph.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from claimloom.llm.anchors import find_hamming_pairs
from claimloom.llm.corpus import ADDRESS_TYPE, Corpus, text_or_empty
from claimloom.llm.tasks import Batches, map_batches
from claimloom.operators.components import connected_components
from claimloom.operators.skew import join_parent
from claimloom.sources.storage import materialize

HASH_SEED = 42

# Bit counts are summed as uint16, so limit the batch size to avoid overflow.
_SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class NearDedupResult:
    """``decisions`` has one row of (address, doc_id, fingerprint, component_id, kept) per document."""

    corpus: Corpus
    decisions: DataFrame

    def kept_documents(self) -> DataFrame:
        """Return one document per connected component, with all its columns."""
        return self.corpus.without(self.decisions.where(~col("kept")))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> NearDedupResult:
    """Cluster documents (doc_id, text) by linking fingerprints within a Hamming distance of ``max_distance``.

    ``component_id`` is the smallest doc_id in the connected component, and that document is marked ``kept``.

    Text that is null or has no words gets fingerprint 0, which is matched like any other. Long texts are not
    truncated. Null doc_ids sort last. Among duplicate rows, or rows that tie on doc_id, exactly one is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield batch.drop_columns(["text"]).append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    corpus = Corpus.of(documents)
    texts = corpus.scan(col("doc_id").cast("long"), text_or_empty())
    hashed = materialize(
        map_batches(
            texts,
            add_fingerprints,
            f"address {ADDRESS_TYPE}, doc_id long, fingerprint long",
        )
    )

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "address")
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(find_hamming_pairs(nodes, max_distance)).toDF(
        "fingerprint", "component"
    )
    duplicate_nodes = materialize(
        nodes.join(components, "fingerprint", "left")
        .where(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    survivors = materialize(
        duplicate_nodes.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    survivor_lookup = materialize(
        join_parent(duplicate_nodes, survivors, "component").select(
            "fingerprint", "keeper"
        )
    )

    survivor = coalesce("keeper", sort_key)
    decisions = join_parent(hashed, survivor_lookup, "fingerprint", "left").select(
        "address",
        "doc_id",
        "fingerprint",
        survivor["doc_id"].alias("component_id"),
        (survivor["address"] == col("address")).alias("kept"),
    )
    return NearDedupResult(corpus, decisions)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
