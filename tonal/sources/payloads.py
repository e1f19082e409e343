"""Landed fetch responses to canonical article rows.

Payloads land one row per HTTP attempt: ``payload_id, request_id, source, batch_id,
page, attempt, status, fetched_at, payload``.  Each outlet kind has an extractor that
parses its payloads with a declared schema, explodes the items with their 0-based
position (``item_pos``) and projects the canonical columns::

    payload_id, item_pos, batch_id, headline, link, body, timestamp, source

Payloads that cannot be parsed and items whose date cannot be read are not dropped
silently: each extractor returns them as rejects with a reason
(``unparsable_payload`` or ``bad_date``) and the raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonal.functions.dates import normalize_timestamp
from tonal.functions.html import html_unescape, main_text
from tonal.functions.text import blank
from tonal.operators.common import newest_per_key, union_all
from tonal.schemas import EXTRACT_COLUMNS, REJECT_COLUMNS

GUARDIAN_JSON = ("response STRUCT<results: ARRAY<STRUCT<webTitle: STRING, webUrl: STRING, "
                 "webPublicationDate: STRING, fields: STRUCT<trailText: STRING>>>>")
NYTIMES_JSON = ("response STRUCT<docs: ARRAY<STRUCT<headline: STRUCT<main: STRING>, "
                "web_url: STRING, pub_date: STRING, abstract: STRING, lead_paragraph: STRING>>>")
RSS_XML = ("channel STRUCT<item: ARRAY<STRUCT<title: STRING, link: STRING, "
           "description: STRING, pubDate: STRING>>>")
# Element text is kept exactly: no trimming of outer spaces, CDATA verbatim.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

# The end of a feed: only white space, comments and processing instructions follow the root element.
FEED_END = r"(?s)</rss\s*>(?:\s+|<!--.*?-->|<\?.*?\?>)*\z"

RSS_SOURCES = ("bbc", "npr", "foxnews")
AGGREGATOR_SOURCES = ("cnn",)
UNPARSABLE, BAD_DATE = "unparsable_payload", "bad_date"


OUTCOME_COLUMNS = EXTRACT_COLUMNS + ["reason", "raw_text"]


@dataclass
class Extract:
    """One extractor's outcome: accepted rows (``reason`` NULL) and rejects together.

    Keeping both in one DataFrame lets a writer parse the payloads once, store the
    outcome, and split it into the raw table and the quarantine.
    """

    outcome: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.outcome.filter(F.col("reason").isNull()).select(*EXTRACT_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return self.outcome.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def fetched(payloads: DataFrame, sources) -> DataFrame:
    """Status-200 payloads of the given outlets."""
    return payloads.filter(F.col("source").isin(list(sources)) & (F.col("status") == 200))


def listed(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per item, with its 0-based position, and one for each payload without readable items.

    The latter has ``bad`` set and its text in ``raw_text``, so that a payload is parsed once for both.
    """
    bad = F.col("items").isNull()
    nothing = F.array(F.lit(None).cast(parsed.schema["items"].dataType.elementType))
    return parsed.select("payload_id", "batch_id", "source", *keep, bad.alias("bad"), F.when(bad, F.col("payload")).alias("raw_text"),
                         F.posexplode(F.when(bad, nothing).otherwise(F.col("items"))).alias("item_pos", "item"))


def _dated(items: DataFrame) -> Extract:
    """Read ``date_text`` as UTC in one pass: dated items are accepted, undated items
    become ``bad_date`` rejects carrying their date text, and bad payloads ``unparsable_payload``."""
    undated = F.col("timestamp").isNull()
    return Extract(items.withColumn("timestamp", normalize_timestamp("date_text"))
                   .withColumn("item_pos", F.when(~F.col("bad"), F.col("item_pos")).cast("int")).select(
        *EXTRACT_COLUMNS,
        F.when(F.col("bad"), F.lit(UNPARSABLE)).when(undated, F.lit(BAD_DATE)).alias("reason"),
        F.when(F.col("bad"), F.col("raw_text")).when(undated, F.col("date_text")).alias("raw_text")))


def one_json(column: str, fields: str) -> Column:
    """A text that is one JSON document and nothing else, with the given fields; otherwise NULL.

    A reader of one document ignores what follows it.  So the text is read as the first of two elements of an array,
    whose second one is known: whatever else the text holds would part, move or hide it.
    """
    both = F.from_json(F.concat(F.lit("["), F.col(column), F.lit(',{"last":1}]')),
                       f"ARRAY<STRUCT<last: INT, {fields.replace(' ', ': ', 1)}>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(both) == 2) & (both[1]["last"] == 1), both[0])


# --- Guardian: one JSON search response per payload ----------------------------------

def parse_guardian(payloads: DataFrame) -> DataFrame:
    return fetched(payloads, ["guardian"]).withColumn(
        "items", one_json("payload", GUARDIAN_JSON)["response"]["results"])


def guardian_items(parsed: DataFrame) -> DataFrame:
    return listed(parsed).select(
        "payload_id", "item_pos", "batch_id", "source", "bad", "raw_text",
        F.col("item.webTitle").alias("headline"), F.col("item.webUrl").alias("link"),
        F.col("item.fields.trailText").alias("body"),
        F.col("item.webPublicationDate").alias("date_text"))


def extract_guardian(payloads: DataFrame) -> Extract:
    """Every item of every fetched Guardian response, strings kept as received."""
    return _dated(guardian_items(parse_guardian(payloads)))


# --- NYT: paged JSON search responses ------------------------------------------------

def parse_nytimes(payloads: DataFrame) -> DataFrame:
    return fetched(payloads, ["nytimes"]).withColumn(
        "items", one_json("payload", NYTIMES_JSON)["response"]["docs"])


def _first_documents(payloads: DataFrame, target: int) -> DataFrame:
    """The rows of :func:`first_documents`, and one for each unreadable page."""
    page = Window.partitionBy("request_id", "page").orderBy("attempt", "payload_id")
    request = Window.partitionBy("request_id")
    before = request.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    counts = F.when((F.col("attempt_rank") == 1) & F.col("items").isNotNull(), F.size("items"))
    pages = (parse_nytimes(payloads).withColumn("attempt_rank", F.row_number().over(page))
             .withColumn("documents", counts)
             .withColumn("stop_page", F.min(F.when(F.col("documents") == 0, F.col("page"))).over(request))
             .withColumn("first_rank", F.coalesce(F.sum("documents").over(before), F.lit(0)) + 1))
    taken = (F.col("documents") > 0) & (F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
    return (listed(pages.filter(F.col("items").isNull() | (taken & (F.col("first_rank") <= target))), "request_id", "page", "first_rank")
            .withColumnRenamed("item", "doc").withColumn("rank", (F.col("first_rank") + F.col("item_pos")).cast("int"))
            .filter(F.col("bad") | (F.col("rank") <= target)))


def first_documents(payloads: DataFrame, target: int = 100) -> DataFrame:
    """The first ``target`` documents of each paged request.

    Per ``request_id`` pages are read in ascending order; a page is its status-200
    attempt with the lowest ``attempt``; pages without one, or not JSON with
    ``response.docs``, are skipped; reading stops at the first empty page.  Documents
    are ranked by (page, position).

    Ranks come from a running sum of page sizes over the page rows, so documents are
    only exploded for pages that start within the first ``target`` ranks and never
    shuffled or sorted one by one.
    """
    return _first_documents(payloads, target).filter(~F.col("bad")).withColumn("item_pos", F.col("item_pos").cast("int"))


def extract_nytimes(payloads: DataFrame, target: int = 100) -> Extract:
    """The first documents of each request, with the body fallback and blank bodies dropped.

    body = abstract, unless abstract is an empty or all-white-space string, then
    lead_paragraph; a NULL abstract stays NULL.  Documents whose body is then a blank
    string are dropped (NULL bodies are kept).
    """
    abstract, lead = F.col("doc.abstract"), F.col("doc.lead_paragraph")
    body = F.when(blank(abstract), lead).otherwise(abstract)
    items = _first_documents(payloads, target).select(
        "payload_id", "item_pos", "batch_id", "source", "bad", "raw_text",
        F.col("doc.headline.main").alias("headline"),
        F.col("doc.web_url").alias("link"), body.alias("body"),
        F.col("doc.pub_date").alias("date_text"))
    return _dated(items.filter(F.col("body").isNull() | ~blank(F.col("body"))))


# --- RSS 2.0 feeds -------------------------------------------------------------------

def parse_rss(payloads: DataFrame, sources=RSS_SOURCES) -> DataFrame:
    """Feeds parsed with a declared schema; ``items`` is NULL for a feed that is NULL,
    not well-formed XML (cut off, or an undeclared entity such as ``&nbsp;``) or has no
    channel, and an empty array for an empty channel."""
    parsed = fetched(payloads, sources).withColumn("feed", F.from_xml("payload", RSS_XML, XML_OPTIONS))
    channel = F.when(F.col("payload").rlike(FEED_END), F.col("feed.channel"))
    return parsed.withColumn(
        "items", F.when(channel.isNotNull(), F.coalesce(channel["item"], F.array())))


def rss_items(parsed: DataFrame) -> DataFrame:
    return listed(parsed).select(
        "payload_id", F.col("item_pos").cast("int"), "batch_id", "source", "bad", "raw_text",
        F.col("item.title").alias("headline"), F.col("item.link").alias("link"),
        F.col("item.description").alias("description"),
        F.col("item.pubDate").alias("date_text"))


def extract_rss(payloads: DataFrame, sources=RSS_SOURCES) -> Extract:
    """Every item of every fetched feed; the body's HTML character references are
    decoded once more (headlines and links are kept as the XML gives them)."""
    return _dated(rss_items(parse_rss(payloads, sources)).withColumn("body", html_unescape(F.col("description"))))


# --- Aggregator feed: resolve links, download pages, extract the text -----------------

def resolve_links(resolutions: DataFrame) -> DataFrame:
    """Per feed link with a success: the publisher URL of its latest successful
    resolution (ties to the greatest URL), all attempts and the failed ones."""
    success = (F.col("status") == F.lit(True)) & F.col("decoded_url").isNotNull()
    latest = F.max(F.when(success, F.struct("resolved_at", "decoded_url")))
    return (resolutions.groupBy("feed_link")
            .agg(latest.alias("best"), F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~F.coalesce(F.col("status"), F.lit(False))).alias("failures"))
            .filter(F.col("best").isNotNull())
            .select("feed_link", F.col("best.decoded_url").alias("decoded_url"),
                    "attempts", "failures"))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Per URL: the latest downloaded page with status 200 and HTML (ties: higher page_id).

    Only narrow columns are shuffled to pick the winner; HTML is not moved here.
    """
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return newest_per_key(ok.select("url", "fetched_at", "page_id"), ["url"],
                          [F.col("fetched_at").desc(), F.col("page_id").desc()])


def page_texts(pages: DataFrame, page_ids: DataFrame | None = None) -> DataFrame:
    """``page_id, url, main_text`` for usable pages (optionally only the given ids)."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    if page_ids is not None:
        ok = ok.join(page_ids.select("page_id"), "page_id", "left_semi")
    return ok.select("page_id", "url", main_text(F.col("html")).alias("main_text"))


def _join_if_set(items: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``.  Items without one match nothing, so each gets a key of its own and
    they spread over the tasks instead of meeting in the one for NULL."""
    own = F.struct(F.col(key).alias("key"), F.when(F.col(key).isNull(), F.struct("payload_id", "item_pos")).alias("item"))
    nobody = F.lit(None).cast(items.select("payload_id", "item_pos").schema)
    match = F.struct(F.col(key).alias("key"), nobody.alias("item"))
    return (items.withColumn("_own", own)
            .join(other.filter(F.col(key).isNotNull()).select(match.alias("_match"), *[c for c in other.columns if c != key]),
                  F.col("_own") == F.col("_match"), "left").drop("_own", "_match"))


def aggregator_stages(payloads: DataFrame, resolutions: DataFrame, pages: DataFrame) -> DataFrame:
    """Every aggregator item with how far it got (resolved URL, page, text, date), and one row for each bad payload."""
    resolved = _join_if_set(rss_items(parse_rss(payloads, AGGREGATOR_SOURCES)), resolve_links(resolutions).select(
        F.col("feed_link").alias("link"), "decoded_url"), "link")
    chosen = usable_pages(pages)
    with_page = _join_if_set(resolved, chosen.select(F.col("url").alias("decoded_url"), "page_id"), "decoded_url")
    texts = page_texts(pages, with_page.filter(F.col("page_id").isNotNull()).select("page_id").distinct())
    return (_join_if_set(with_page, texts.select("page_id", "main_text"), "page_id")
            .withColumn("timestamp", normalize_timestamp("date_text")))


def extract_aggregator(payloads: DataFrame, resolutions: DataFrame, pages: DataFrame) -> Extract:
    """Full-text rows for aggregator items: the link becomes the publisher URL and the
    body the page's main text.  Items without a resolution, a usable page or text are
    dropped; undated ones are rejects."""
    staged = aggregator_stages(payloads, resolutions, pages)
    return _dated(staged.filter(F.col("bad") | F.col("main_text").isNotNull()).select(
        "payload_id", "item_pos", "batch_id", "bad", "raw_text", "headline", F.col("decoded_url").alias("link"),
        F.col("main_text").alias("body"), "date_text", "source"))


def aggregator_funnel(payloads: DataFrame, resolutions: DataFrame, pages: DataFrame) -> DataFrame:
    """Per load: aggregator payloads and items through resolution, page, text and date."""
    parsed = parse_rss(payloads, AGGREGATOR_SOURCES)
    per_payload = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("items").isNull()).alias("unparsable"))
    staged = aggregator_stages(payloads, resolutions, pages).filter(~F.col("bad"))
    per_item = staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("decoded_url").isNotNull()).alias("resolved"),
        F.count_if(F.col("page_id").isNotNull()).alias("fetched"),
        F.count_if(F.col("main_text").isNotNull()).alias("with_text"),
        F.count_if(F.col("main_text").isNotNull() & F.col("timestamp").isNotNull()).alias("kept"))
    zero = F.lit(0).cast("bigint")
    return per_payload.join(per_item, "batch_id", "left").select(
        "batch_id", "payloads", "unparsable",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("items", "resolved", "fetched", "with_text", "kept")])


# --- all outlets ---------------------------------------------------------------------

def extract_all(payloads: DataFrame, resolutions: DataFrame, pages: DataFrame,
                nytimes_target: int = 100) -> Extract:
    """One extract of every outlet kind; an outlet whose payloads all failed adds nothing."""
    parts = [extract_guardian(payloads), extract_nytimes(payloads, nytimes_target),
             extract_rss(payloads), extract_aggregator(payloads, resolutions, pages)]
    return Extract(union_all([p.outcome.select(*OUTCOME_COLUMNS) for p in parts]))


def publication_dates(payloads: DataFrame) -> DataFrame:
    """Every item's date text in every fetched payload that parses, read as UTC."""
    nyt = listed(parse_nytimes(payloads)).withColumn("date_text", F.col("item.pub_date"))
    guardian = guardian_items(parse_guardian(payloads))
    feeds = rss_items(parse_rss(payloads, RSS_SOURCES + AGGREGATOR_SOURCES))
    return union_all([i.filter(~F.col("bad")).select("payload_id", "item_pos", "date_text") for i in (guardian, nyt, feeds)]).select(
        "payload_id", F.col("item_pos").cast("int"), "date_text",
        normalize_timestamp("date_text").alias("utc_ts"))
