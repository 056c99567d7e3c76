"""Parse scraped download pages: detect access-denied responses, extract links and resolve workbook URLs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.markup import (
    extract_attribute,
    elements,
    visible_text,
    strip_comments_and_scripts,
)
from tidewell.functions.text import any_of, contains_any, ends_with_any, lookup_value
from tidewell.functions.urls import (
    last_segment,
    name_or_default,
    percent_decode,
    resolve_url,
    url_file_name,
    url_path,
)
from tidewell.operators.joins import repartition_if_small

# Phrases that indicate an access-denied page. Only the two EXACT phrases are matched case-sensitively.
ACCESS_DENIED_PHRASES = (
    "access denied",
    "forbidden",
    "403 forbidden",
    "access to this resource on the server is denied",
    "you don't have permission to access",
)
EXACT_ACCESS_DENIED_PHRASES = ("Access Denied", "Forbidden")

DOWNLOAD_ENDINGS = (".xlsx", ".xls")


@dataclass(frozen=True)
class LinkRule:
    """Rule for matching a link and naming the downloaded file.

    ``endings`` restricts the allowed URL suffixes. If ``default_name`` is None, no file name is derived. If
    ``decode_name`` is set, the path is percent-decoded before its last segment is extracted.
    """

    phrase: str
    match_case: bool = False
    endings: Sequence[str] = ()
    default_name: str | None = None
    decode_name: bool = False

    def accepts(self, text: Column, href: Column) -> Column:
        """Return whether a link's visible text and href match this rule."""
        has_phrase = (
            text.contains(self.phrase)
            if self.match_case
            else F.lower(text).contains(self.phrase.lower())
        )
        return (
            has_phrase & ends_with_any(href, self.endings)
            if self.endings
            else has_phrase
        )

    def file_name(self, url: Column) -> Column | None:
        """Return the file name for the download, or None if the rule has no ``default_name``."""
        if self.default_name is None:
            return None
        path = percent_decode(url_path(url)) if self.decode_name else url_path(url)
        return name_or_default(
            last_segment(path), F.lit(self.default_name), DOWNLOAD_ENDINGS
        )


# Rules for finding the workbook link on each publisher's page.
WORKBOOK_LINKS = {
    "baker": LinkRule("North America Rotary Rig Count (", match_case=True),
    "finra": LinkRule("download the data", default_name="margin-statistics.xlsx"),
    "usda": LinkRule(
        "U.S. farm sector financial indicators",
        endings=DOWNLOAD_ENDINGS,
        default_name="usda_downloaded_data.xlsx",
        decode_name=True,
    ),
}


def _link_elements() -> Column:
    return elements(strip_comments_and_scripts(F.col("html")), "a")


def flag_access_denied(
    pages: DataFrame, phrases: Sequence[str] = ACCESS_DENIED_PHRASES
) -> DataFrame:
    """Flag access-denied pages, replacing ``html`` with ``denied``, ``phrase`` and ``denied_exact``.

    Matching runs on the raw HTML. ``phrase`` is the first entry in ``phrases`` that matches.
    """
    matched_phrase = F.coalesce(
        *(
            F.when(F.col("lowered").contains(phrase.lower()), phrase)
            for phrase in phrases
        )
    )
    has_exact_match = contains_any(
        F.col("html"), EXACT_ACCESS_DENIED_PHRASES
    ).eqNullSafe(True)
    passthrough_cols = [name for name in pages.columns if name != "html"]
    return (
        pages.withColumn("lowered", F.lower("html"))
        .select(
            *passthrough_cols,
            matched_phrase.alias("phrase"),
            has_exact_match.alias("denied_exact")
        )
        .select(
            *passthrough_cols,
            F.isnotnull("phrase").alias("denied"),
            "phrase",
            "denied_exact"
        )
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the position, visible text, href and classes of each ``a`` element outside comments and scripts."""
    link = F.col("link")
    return (
        repartition_if_small(pages, "page_id")
        .select("page_id", F.posexplode(_link_elements()).alias("link_no", "link"))
        .withColumns(
            {
                "link_text": visible_text(link),
                "href": extract_attribute(link, "href"),
                "classes": extract_attribute(link, "class"),
            }
        )
        .drop("link")
    )


def find_links(pages: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the links matching ``rule``, with ``exact_case`` flagging case-sensitive matches of its phrase."""
    text = F.col("link_text")
    matching_links = extract_page_links(pages).filter(rule.accepts(text, F.col("href")))
    return matching_links.withColumn("exact_case", text.contains(rule.phrase))


def name_linked_files(pages: DataFrame) -> DataFrame:
    """Return each distinct href with its download file name and link count."""
    link_counts = (
        extract_page_links(pages)
        .groupBy("href")
        .agg(F.count("href").alias("links"))
        .filter("links > 0")
    )
    return link_counts.select(
        "href", url_file_name(F.col("href")).alias("file_name"), "links"
    )


def resolve_downloads(
    pages: DataFrame, rules: Mapping[str, LinkRule] = WORKBOOK_LINKS
) -> DataFrame:
    """Resolve each page's workbook URL and file name, with a status of ``denied``, ``no_link`` or ``found``.

    Uses the first link that has an href and matches the rule for the page's source.
    """
    source = F.col("source")
    url = F.col("download_url")

    def parse_link(link: Column) -> Column:
        return F.struct(
            visible_text(link).alias("text"),
            extract_attribute(link, "href").alias("href"),
        )

    def matches_rule(link: Column) -> Column:
        text, href = link["text"], link["href"]
        return href.isNotNull() & any_of(
            (source == name) & rule.accepts(text, href) for name, rule in rules.items()
        )

    first_matching_href = F.get(
        F.filter(F.transform(_link_elements(), parse_link), matches_rule), 0
    )["href"]
    status = (
        F.when(F.col("denied"), "denied")
        .when(url.isNull(), "no_link")
        .otherwise("found")
    )
    file_name = F.when(
        url.isNotNull(),
        lookup_value(
            source, {name: rule.file_name(url) for name, rule in rules.items()}
        ),
    )
    return (
        repartition_if_small(pages, "page_id")
        .withColumn("denied", contains_any(F.col("html"), EXACT_ACCESS_DENIED_PHRASES))
        .withColumn("href", F.when(~F.col("denied"), first_matching_href))
        .withColumn("download_url", resolve_url(F.col("url"), F.col("href")))
        .select(
            "page_id",
            "source",
            status.alias("status"),
            "download_url",
            file_name.alias("file_name"),
        )
    )
