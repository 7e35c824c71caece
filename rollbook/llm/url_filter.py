"""Filter pages with URL allow/block rules that propagate to each page's aliases.

Redirects and canonical links connect URLs into alias groups, which are computed as connected components.
A page that matches a rule directly gets that rule's verdict. Any other page is allowed if a rule allows one of
its aliases, otherwise blocked if a rule blocks one, and allowed by default.
"""

from __future__ import annotations

import re
import string
from contextlib import suppress
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts, sanitize_utf8
from rollbook.llm.columns import selective_join, text_or_empty
from rollbook.llm.markup import START, parse_attributes, events
from rollbook.scaling.components import connected_components
from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)="
_REFRESH_TARGET_REGEX = re.compile(
    r"""\A[^;,]*+[;,]\s*+(?:url\s*+=\s*+)?["']?([^"']+)""", re.IGNORECASE
)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and the path, or an empty string if absent."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Return the URL's path without its query or fragment, or an empty string if absent."""
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column | str) -> Column:
    """Strip the URL variations that sites routinely redirect between. Return null if the URL has no host.

    Removes the scheme, user info, a default port, a ``www.`` or ``m.`` prefix, a trailing dot or slash, tracking
    parameters and the fragment.
    """
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1),
        r"^(www|m)\.(?=.+\.)|\.?(:(80|443))?\z",
        "",
    )
    parameters = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    return F.when(
        host != "",
        F.concat(
            host, F.regexp_replace(extract_path(url), r"/\z", ""), F.lit("?"), query
        ),
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return a ``(url, target)`` row for each canonical link and meta refresh redirect in the pages' ``html``."""
    candidates = pages.where(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    targets = candidates.select(
        "url",
        map_texts(
            _parse_alias_targets, "array<string>", "html", sanitize_utf8("url")
        ).alias("targets"),
    )
    return targets.select("url", F.explode("targets").alias("target"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, direct ``rule``, ``verdict`` and inherited ``alias_rule``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when
    its path, which may be null or empty, is a prefix of the URL's path. The longest rule wins, and allow rules win
    ties. ``redirects`` adds ``(url, target)`` pairs observed by a crawler to those declared in the pages.
    Targets are matched against the rules even if they are not in ``pages``. A page without a host has no rule and
    no aliases.
    """
    links = extract_aliases(pages)
    links = materialize(
        links
        if redirects is None
        else links.unionByName(redirects.select("url", "target"))
    )
    pages = materialize(pages.select("page_id", *_url_columns("url")))
    linked_urls = links.select(F.explode(F.array("url", "target")).alias("url")).select(
        _url_columns("url")
    )
    direct_matches = materialize(
        _match_direct_rules(pages.drop("page_id").unionByName(linked_urls), rules)
    )

    edges = links.select(
        normalize_url("url").alias("source"), normalize_url("target").alias("target")
    )
    alias_groups = connected_components(
        edges.where("source <> target").distinct()
    ).toDF("address", "group")

    def with_alias_group(df: DataFrame) -> DataFrame:
        return splittable_join(df, alias_groups, ["address"], "left").withColumn(
            "group", F.coalesce("group", "address")
        )

    winning_rule = F.max(F.struct("own.allows", "own.rule")).alias("inherited")
    group_rules = materialize(
        with_alias_group(direct_matches).groupBy("group").agg(winning_rule)
    )
    pages_with_rules = splittable_join(
        with_alias_group(pages), direct_matches, ["host", "path", "address"], "left"
    )
    return splittable_join(pages_with_rules, group_rules, ["group"], "left").select(
        "page_id",
        "host",
        "path",
        "own.rule",
        F.when(F.coalesce("own.allows", "inherited.allows", F.lit(True)), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        F.when(F.col("own").isNull(), F.col("inherited.rule")).alias("alias_rule"),
    )


def _url_columns(url: str) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalize_url(url).alias("address"),
    ]


def _match_direct_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the winning rule for each distinct URL that matches one, using an equi-join on domain suffixes."""
    rules = materialize(
        rules.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .select(
            extract_host(F.concat(F.lit("://"), "host")),
            text_or_empty("path"),
            F.col("verdict") == ALLOW,
        )
        .toDF("domain", "rule_path", "allows")
        .distinct()
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -1 - i) for i in range(max_labels)))
    )
    rule = F.concat("domain", "rule_path")
    return (
        selective_join(
            urls.withColumn("domain", F.explode(suffixes)), rules, ["domain"]
        )
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path", "address")
        .agg(
            F.max(
                F.struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
            ).alias("own")
        )
    )


def _parse_alias_targets(html: str, url: str) -> list[str]:
    base_href, references, targets = "", {}, []
    for event_type, tag, raw_attributes in events(html):
        if event_type != START or tag not in ("base", "link", "meta"):
            continue
        attributes = parse_attributes(raw_attributes)
        if tag == "base":
            base_href = base_href or attributes.get("href", "")
        elif "canonical" in attributes.get(
            "rel", ""
        ).lower().split() and attributes.get("href"):
            references[attributes["href"]] = None
        elif attributes.get("http-equiv", "").lower() == "refresh":
            references |= dict.fromkeys(
                _REFRESH_TARGET_REGEX.findall(attributes.get("content", ""))
            )
    for reference in references:
        with suppress(ValueError):
            targets.append(urljoin(urljoin(url, base_href.strip()), reference.strip()))
    return targets
