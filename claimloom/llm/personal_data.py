"""Detect personal data (PII) by bootstrapping from known formats, using only built-in Spark functions.

See Agichtein and Gravano, "Snowball", 2000, and Pantel and Pennacchiotti, "Espresso", 2006. The seeds are emails,
IP addresses, card numbers and phone numbers that pass strict validation. Their surrounding words become context
patterns, which form a bipartite graph with the values. Scoring alternates: a pattern is scored by the fraction of
its distinct values known to be of one kind, and a value by the reliable patterns it occurs in. For example,
"call me on" can detect a number in an unknown format, which then provides evidence for other patterns.

The (pattern, value) edges are deduplicated, so duplicate text does not affect scores. Joins on them salt hot keys.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    forall,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from claimloom.functions.lookup import lookup
from claimloom.llm.corpus import Corpus
from claimloom.operators.frames import union_all
from claimloom.operators.skew import join_parent
from claimloom.sources.storage import materialize

# The possessive quantifiers and lookbehinds do not affect matches. They keep time linear and stack depth constant.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(BASE_PATTERNS)

# Candidate identifiers: an email address with "at" spelled out, or a token containing a digit or an @. A token can
# extend across single separators and across spaces between digits.
_OBFUSCATED_EMAIL_PATTERN = r"[\p{L}0-9._-]++(?: at | ?[\[(]at[\])] ?)[\p{L}0-9-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\p{L}0-9-]++)++"
_IDENTIFIER_PATTERN = r"(?:\+|\((?=[0-9]{1,4}\)))?[\p{L}._-]*+[0-9@](?:[._@/-]?[\p{L}0-9]|(?<=[0-9])(?:\) ?| \(?)[0-9])*+"
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}0-9._@-])(?:{_OBFUSCATED_EMAIL_PATTERN}|{_IDENTIFIER_PATTERN})"
)
_CANDIDATE = "candidate"
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. Patterns must reach ``min_reliability``, and ``damping`` scales their values' confidence.

    Each pass expands one hop further from the seeds, and these two settings limit semantic drift.
    Iteration stops when a pass finds no new values, or after ``passes`` passes if that is set.
    """

    min_reliability: float = 0.5
    damping: float = 0.95
    passes: int | None = None


@dataclass(frozen=True)
class PersonalDataResult:
    """``found`` has (address, spans) for documents with matches; ``patterns`` has (pattern, kind, reliability).

    A span is (start, end, kind, discovered), with offsets in code points and an exclusive end. Spans are sorted by
    start offset, then by position in ``KINDS``.
    """

    corpus: Corpus
    found: DataFrame
    patterns: DataFrame

    def spans(self, *columns: str) -> DataFrame:
        """Return the given columns and the detected ``spans`` for every document."""
        joined = self.corpus.scan(struct(*columns).alias("document")).join(
            self.found, "address", "left"
        )
        return joined.select("document.*", coalesce("spans", array()).alias("spans"))

    def redacted(self) -> DataFrame:
        """Return every (doc_id, text) with each span replaced by "[kind]". Overlapping spans are merged."""
        text = col("text")

        def redact_span(acc: Column, span: Column) -> Column:
            text_before = substr(text, acc["end"] + 1, span["start"] - acc["end"])
            appended = concat(
                acc["text"], text_before, lit("["), span["kind"], lit("]")
            )
            redacted_text = when(span["start"] >= acc["end"], appended).otherwise(
                acc["text"]
            )
            return struct(
                redacted_text.alias("text"),
                greatest(acc["end"], span["end"]).alias("end"),
            )

        def append_remainder(acc: Column) -> Column:
            return concat(acc["text"], substr(text, acc["end"] + 1))

        initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
        return self.spans("doc_id", "text").select(
            "doc_id",
            aggregate("spans", initial, redact_span, append_remainder).alias("text"),
        )


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataResult:
    """Find the base spans in each document's full ``text``, and add the spans discovered by bootstrapping.

    Base spans are the leftmost matches of ``BASE_PATTERNS``, non-overlapping within a kind, that pass validation.
    They are always kept, and discovered spans never overlap them. Optional ``seeds`` of (kind, value) can add
    other kinds, such as member numbers. A value discovered in one document is reported wherever it occurs.

    Null or empty text has no spans. Null doc_ids and duplicate rows are kept, and ties between kinds go to the
    name that sorts last. Other columns are ignored, and empty input returns no rows.
    """
    if bootstrap.passes is not None and bootstrap.passes < 1:
        raise ValueError("Bootstrapping takes one pass at least")
    corpus = Corpus.of(documents)
    mentions = materialize(_extract_mentions(corpus.scan("text")))
    base = mentions.where(col("kind") != _CANDIDATE)
    candidates = mentions.where(col("kind") == _CANDIDATE)
    all_seeds = union_all(
        df.select("kind", "value") for df in (base, seeds) if df is not None
    )
    seed_values = (
        all_seeds.dropna()
        .groupBy("value")
        .agg(F.max("kind").alias("kind"), lit(1.0).alias("confidence"))
    )
    known_values, patterns = _bootstrap(mentions, materialize(seed_values), bootstrap)

    discovered = join_parent(candidates.drop("kind"), known_values, "value").withColumn(
        "discovered", lit(True)
    )
    spans = base.withColumn("discovered", lit(False)).unionByName(
        discovered, allowMissingColumns=True
    )
    span = struct("start", "end", "kind", "discovered").alias("span")
    sorted_spans = array_sort(
        collect_list(struct("start", array_position(lit(KINDS), col("kind")), span))
    )
    return PersonalDataResult(
        corpus,
        spans.groupBy("address").agg(sorted_spans["span"].alias("spans")),
        patterns,
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return (address, kind, value, start, end, patterns) for base spans and candidates that do not overlap them."""
    text = col("text")
    regexes = {**BASE_PATTERNS, _CANDIDATE: _CANDIDATE_PATTERN}
    has_digit = col("digits")
    prefilters = {
        "email": text.contains("@"),
        "ip": has_digit,
        "card": has_digit,
        "phone": text.contains("+"),
    }
    match_exprs = [
        struct(
            lit(kind).alias("kind"),
            when(
                prefilters.get(kind, lit(True)), regexp_extract_all(text, lit(regex), 0)
            ).alias("value"),
        )
        for kind, regex in regexes.items()
    ]
    # Spark does not return match offsets, so derive them from the text between matches, which also provides context.
    gaps = lookup("kind", {kind: split(text, regex) for kind, regex in regexes.items()})
    gaps_after = F.slice("before", 2, size("value")).alias("after")
    matches = (
        texts.withColumn("digits", text.rlike("[0-9]"))
        .select("address", "text", inline(array(*match_exprs)))
        .where(size("value") > 0)
        .select("address", "kind", "value", gaps.alias("before"))
        .select(
            "address",
            "kind",
            posexplode(arrays_zip("value", "before", gaps_after)).alias(
                "number", "match"
            ),
        )
        .select("address", "kind", "number", "match.*")
        .where(col("value").isNotNull())
        .withColumns(
            {"advance": length("before") + length("value"), "valid": _is_valid()}
        )
        .withColumn("patterns", when(col("valid"), _context_patterns()))
        .drop("before", "after")
        .repartition("address")
    )
    end = F.sum("advance").over(Window.partitionBy("address", "kind").orderBy("number"))
    valid_spans = matches.withColumns(
        {"end": end, "start": end - length("value")}
    ).where("valid")

    is_base = col("kind") != _CANDIDATE
    doc_window = Window.partitionBy("address")
    prev_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (prev_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
    mentions = valid_spans.withColumn("overlaps", overlaps_base).where(
        is_base | ~col("overlaps")
    )
    return mentions.select("address", "kind", "value", "start", "end", "patterns")


def _is_valid() -> Column:
    digits = regexp_replace("value", "[^0-9]", "")
    octets_valid = forall(
        split("value", r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )
    checks = {
        "email": lit(True),
        "ip": octets_valid,
        "card": when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        ),
        "phone": length(digits).between(10, 15),
        _CANDIDATE: length("value") >= _MIN_CANDIDATE_LENGTH,
    }
    return lookup("kind", checks)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = transform(regexp_extract_all(reverse(digits), lit("."), 0), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10 == 0


def _context_patterns() -> Column:
    """Build a value's patterns: the two preceding words, the word on each side, and the preceding word plus shape."""

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)

    before = tokenize(right("before", lit(_CONTEXT_CHARS)))
    after = tokenize(left("after", lit(_CONTEXT_CHARS)))
    last = try_element_at(before, lit(-1))
    second_last = try_element_at(before, lit(-2))
    value = col("value")
    shape = (
        when(value.rlike(r"@|\Wat\W"), " <address>")
        .when(value.rlike(r"\p{L}"), " <code>")
        .otherwise(" <number>")
    )
    patterns = [
        concat(second_last, lit(" "), last, lit(" <>")),
        concat(last, lit(" <> "), get(after, 0)),
        concat(last, shape),
    ]
    return array_compact(array(*patterns))


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Iterate to convergence or the pass limit. Return all known (value, kind, confidence) and reliable patterns."""
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    non_seed_edges = join_parent(edges, seeds, "value", "left_anti")
    known_values = seeds
    seen_values = seeds.select("value").limit(0)
    seen_count = 0
    for _ in itertools.islice(itertools.count(), config.passes):
        patterns = materialize(
            _score_patterns(edges, known_values).where(
                col("reliability") >= config.min_reliability
            )
        )
        if patterns.isEmpty():
            break
        noisy_or = 1 - exp(F.sum(log1p(-col("reliability"))))
        scores = join_parent(
            non_seed_edges, patterns, "pattern", keys_of=edges
        ).groupBy("value", "kind")
        scores = scores.agg(F.round(config.damping * noisy_or, 6).alias("confidence"))
        best_scores = scores.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        discovered = materialize(
            best_scores.select("value", "best.kind", "best.confidence")
        )
        # A value can drop out when others change kind. The set of seen values only grows, which guarantees termination.
        seen_values = materialize(
            seen_values.union(discovered.select("value")).distinct()
        )
        known_values = seeds.unionByName(discovered)
        prev_count = seen_count
        seen_count = seen_values.count()
        if seen_count == prev_count:
            break
    return known_values, patterns


def _score_patterns(edges: DataFrame, known_values: DataFrame) -> DataFrame:
    """Score each pattern's reliability as the Wilson lower bound (z = 2) on its dominant kind's share of values."""
    support = coalesce(F.sum(col("confidence").cast("decimal(7,6)")), lit(0)).cast(
        "double"
    )
    by_kind = join_parent(edges, known_values, "value", "left").groupBy(
        "pattern", "kind"
    )
    by_kind = by_kind.agg(count("*").alias("values"), support.alias("support"))
    top_kind = F.max(struct("support", "kind")).alias("top")
    by_pattern = by_kind.groupBy("pattern").agg(F.sum("values").alias("n"), top_kind)
    hits, n = col("top.support"), col("n")
    reliability = (hits + 2 - 2 * sqrt(hits * (n - hits) / n + 1)) / (n + 4)
    return by_pattern.where(hits > 0).select(
        "pattern", "top.kind", reliability.alias("reliability")
    )
