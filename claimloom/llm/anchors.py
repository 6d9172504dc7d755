"""A Hamming-distance self-join of 64-bit fingerprints using the anchor points algorithm.

See Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012.

The anchors are the 2^26 codewords of the length-31 Hamming code, applied to the low 31 bits of a fingerprint.
The code is perfect with covering radius 1, so each fingerprint has exactly one nearest anchor (its home bucket),
and any fingerprint within distance d of it is within 1 + d of that anchor. Each fingerprint therefore probes the
buckets of the anchors within 1 + d and is compared with their members. A matching pair would be found in both
home buckets, so only the lower of the two is probed: 78 probes on average for d = 2.

Oversized buckets are split by applying the same code to the next 31 bits. A sub-bucket holds at most
32 * 32 * 4 distinct fingerprints, which bounds the comparisons per probe regardless of skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from claimloom.operators.frames import union_all
from claimloom.operators.skew import join_parent
from claimloom.sources.storage import materialize

CODE_LENGTH = 31
COVERING_RADIUS = 1
MAX_BUCKET_SIZE = 4096

# Capped because the table of bit-flip masks is broadcast. At this distance it has 206,368 rows.
MAX_DISTANCE = 4


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return each (left, right) pair of distinct ``fingerprint`` values differing in at most ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    masks = broadcast(
        _build_flip_masks(fingerprints.sparkSession, COVERING_RADIUS + max_distance)
    )
    base = fingerprints.select(
        "fingerprint",
        lit(0).cast("long").alias("cell"),
        lit(max_distance).alias("slack"),
    )
    members = _assign_home_bucket(base, _extract_word(0))
    probes = _expand_probe_buckets(base, _extract_word(0), masks).where(
        col("cell") <= _nearest_anchor(_extract_word(0))
    )

    skewed_buckets = materialize(
        members.groupBy("cell")
        .count()
        .where(col("count") > max_bucket_size)
        .select("cell")
    )
    if skewed_buckets.isEmpty():
        return _compare(members, probes, max_distance)
    unsplit_sides = [
        join_parent(side, skewed_buckets, "cell", "left_anti")
        for side in (members, probes)
    ]
    members, probes = (
        join_parent(side, skewed_buckets, "cell", "left_semi")
        for side in (members, probes)
    )
    split_sides = _assign_home_bucket(members, _extract_word(1)), _expand_probe_buckets(
        probes, _extract_word(1), masks
    )
    return _compare(*unsplit_sides, max_distance).union(
        _compare(*split_sides, max_distance)
    )


def _extract_word(index: int, fingerprint_col: str = "fingerprint") -> Column:
    return shiftrightunsigned(fingerprint_col, index * CODE_LENGTH).bitwiseAND(
        2**CODE_LENGTH - 1
    )


def _syndrome(word: Column) -> Column:
    """Return the 1-based position of the bit where a word differs from its nearest anchor, or 0 for an anchor."""
    checks = range(CODE_LENGTH.bit_length())
    parity_masks = [
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in checks
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(parity_masks)
    )


def _nearest_anchor(word: Column) -> Column:
    return word.bitwiseXOR(
        shiftright(call_function("shiftleft", lit(1).cast("long"), _syndrome(word)), 1)
    )


def _build_flip_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Build all masks that flip up to ``radius`` bits. Masks that share a word's syndrome map it to an anchor."""
    higher_bits = F.filter(
        lit([1 << bit for bit in range(CODE_LENGTH)]), lambda bit: bit > col("flips")
    )
    masks_by_weight = [spark.range(1, numPartitions=1).toDF("flips")]
    for _ in range(radius):
        expanded = masks_by_weight[-1].select(
            "flips", explode(higher_bits).alias("bit")
        )
        masks_by_weight.append(
            expanded.select((col("flips") + col("bit")).alias("flips"))
        )
    return union_all(masks_by_weight).withColumn("syndrome", _syndrome(col("flips")))


def _assign_home_bucket(df: DataFrame, word: Column) -> DataFrame:
    return df.select(
        "fingerprint",
        (shiftleft("cell", CODE_LENGTH) + _nearest_anchor(word)).alias("cell"),
    )


def _expand_probe_buckets(df: DataFrame, word: Column, masks: DataFrame) -> DataFrame:
    """Emit one row per bucket to probe, with the remaining distance budget in ``slack``.

    Each flipped bit beyond the covering radius also adds one to the minimum distance to the bucket's members.
    """
    bucket = shiftleft("cell", CODE_LENGTH) + word.bitwiseXOR(col("flips"))
    slack = col("slack") - greatest(bit_count("flips") - COVERING_RADIUS, lit(0))
    probes = df.withColumn("syndrome", _syndrome(word)).join(masks, "syndrome")
    return probes.select(
        "fingerprint", bucket.alias("cell"), slack.alias("slack")
    ).where(col("slack") >= 0)


def _compare(members: DataFrame, probes: DataFrame, max_distance: int) -> DataFrame:
    left, right = col("left"), col("right")
    within_distance = bit_count(left.bitwiseXOR(right)) <= max_distance
    # Fingerprints with the same home bucket match in both directions, so keep only one ordering.
    is_canonical = (left < right) | (
        _nearest_anchor(_extract_word(0, "left"))
        != _nearest_anchor(_extract_word(0, "right"))
    )
    probes = probes.select("cell", "fingerprint")
    members = members.select("cell", "fingerprint")
    candidate_pairs = probes.toDF("cell", "left").join(
        members.toDF("cell", "right"), "cell"
    )
    return candidate_pairs.where(within_distance & is_canonical).drop("cell")
