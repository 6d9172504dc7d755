"""Extract the main text of web pages by removing each site's template (boilerplate).

See Gibson, Punera and Tomkins, "The volume and evolution of web page templates", 2005. The first pass hashes the
element subtrees of all pages and counts them per host. The second pass removes the recurring ones. Counting
shuffles only digests and uses map-side aggregation, so a host can have any number of pages.
Templates small enough to broadcast are sent to the tasks, which avoids shuffling pages. Otherwise each page is
joined to its own recurring digests, so templates can also be of any size. Both strategies give the same result.
Content that varies on every page, such as adverts and comments, never recurs and is detected by its markup instead.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
)
from xxhash import xxh3_64_intdigest

from claimloom.llm.corpus import ADDRESS_TYPE, Corpus, text_or_empty
from claimloom.llm.html_tree import ParsedPage
from claimloom.llm.tasks import Batches, map_batches, split_batches
from claimloom.operators.frames import union_all
from claimloom.operators.skew import is_broadcastable, join_parent
from claimloom.sources.storage import materialize

_HTML_BYTES_PER_BATCH = 4 * 2**20


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site's template.

    A subtree must appear on at least ``pages`` distinct pages of its host, regardless of the host's size.
    Articles quote each other, so a subtree inside one must also appear on ``share_in_article`` of the host's pages.
    Removing a subtree that wraps an article removes the article too, so it must appear on ``share`` of them.
    """

    pages: int = 3
    share: float = 0.5
    share_in_article: float = 0.8


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row of (page_id, url, text) for each input row of (page_id, url, html).

    The text contains the page's remaining blocks in order, one per line, with character references decoded and
    whitespace collapsed to single spaces. A line break in the markup ends a block.

    Null or empty HTML yields empty text, and long pages are not truncated. A page without a host has no template.
    Duplicate rows each produce an output row, but copies of a page are counted once so their content is not removed
    as boilerplate. Other columns are ignored, and empty input returns no rows.
    """
    corpus = Corpus.of(pages)
    subtrees, template = find_site_templates(corpus, thresholds)
    df = corpus.scan(
        col("page_id").cast("long"),
        col("url").cast("string"),
        host("url"),
        text_or_empty("html"),
    )
    if is_broadcastable(template):
        host_digests = template.groupBy("host").agg(collect_list("digest")).collect()
        by_host = {name: frozenset(digests) for name, digests in host_digests}
        df = df.withColumn("template", lit(None).cast("array<long>"))
    else:
        by_host, df = {}, df.join(
            materialize(match_page_templates(subtrees, template)), "address", "left"
        )

    def extract_text(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html", _HTML_BYTES_PER_BATCH):
            rows = zip(
                *(batch[column].to_pylist() for column in ("html", "host", "template"))
            )
            texts = [
                ParsedPage(html).main_text(
                    by_host.get(name) or frozenset(digests or ())
                )
                for html, name, digests in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return map_batches(
        df.drop("address"), extract_text, "page_id long, url string, text string"
    )


def find_site_templates(
    pages: Corpus, thresholds: TemplateThresholds = TemplateThresholds()
) -> tuple[DataFrame, DataFrame]:
    """Return all page subtrees as (address, host, digest) and a materialized table of recurring (digest, host)."""
    min_shares = {
        "outside": 0.0,
        "around": thresholds.share,
        "inside": thresholds.share_in_article,
    }

    def hash_subtrees(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html", _HTML_BYTES_PER_BATCH):
            page_hashes, *by_region = zip(
                *(
                    _compute_digests(ParsedPage(html))
                    for html in batch["html"].to_pylist()
                )
            )
            digest_arrays = (
                pa.array(digests, pa.list_(pa.int64())) for digests in by_region
            )
            columns = [
                batch["address"],
                batch["host"],
                pa.array(page_hashes),
                *digest_arrays,
            ]
            yield pa.record_batch(columns, ["address", "host", "page", *min_shares])

    valid_pages = pages.scan(host("url"), "html").where(
        col("host").isNotNull() & (col("html") != "")
    )
    schema = f"address {ADDRESS_TYPE}, host string, page long, " + ", ".join(
        f"{name} array<long>" for name in min_shares
    )
    hashed = materialize(map_batches(valid_pages, hash_subtrees, schema))
    occurrences = union_all(
        hashed.select(
            "address",
            "host",
            "page",
            explode(region).alias("digest"),
            lit(min_share).alias("share"),
        )
        for region, min_share in min_shares.items()
    )
    recurring = (
        occurrences.groupBy("host", "digest", "share")
        .agg(count_distinct("page").alias("count"))
        .where(col("count") >= thresholds.pages)
    )
    page_counts = materialize(
        hashed.groupBy("host").agg(count_distinct("page").alias("host_pages"))
    )
    template = join_parent(recurring, page_counts, "host", keys_of=hashed)
    template = template.where(col("count") >= col("share") * col("host_pages")).select(
        "digest", "host"
    )
    return occurrences.select("address", "host", "digest"), materialize(template)


def match_page_templates(subtrees: DataFrame, template: DataFrame) -> DataFrame:
    """Return (address, template) for each page with recurring subtrees, where ``template`` lists their digests."""
    matched = join_parent(subtrees, template, ["digest", "host"], "left_semi")
    return matched.groupBy("address").agg(collect_list("digest").alias("template"))


def host(url: Column | str) -> Column:
    """Extract the lowercase hostname without user info or port, or null if the URL has no host."""
    hostname = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)",
        1,
    )
    return nullif(hostname, lit("")).alias("host")


def _compute_digests(page: ParsedPage) -> tuple[int, list[int], list[int], list[int]]:
    """Return the page's deduplication hash and the digests of its subtrees outside, around and inside articles."""
    wrappers = set()
    for element in page.elements:
        if (element.in_article and element.has_text) or element in wrappers:
            wrappers.add(element.parent)
    outside, around, inside = set(), set(), set()
    for element in page.subtrees():
        (
            inside if element.in_article else around if element in wrappers else outside
        ).add(element.digest)
    # Without article markup, hash only the main text. Otherwise copies with different adverts would count as
    # distinct pages and their shared content would be removed as boilerplate.
    page_hash = (
        page.identity()
        if wrappers
        else xxh3_64_intdigest(page.main_text(()).encode()) >> 1
    )
    return page_hash, sorted(outside), sorted(around), sorted(inside)
