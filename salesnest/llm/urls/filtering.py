"""Classify URLs by the longest matching explicit rule, falling back to their path template."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from salesnest.functions.names import quoted
from salesnest.llm.columns import ascii_lower, text_or_empty
from salesnest.llm.urls.templates import TreeSettings, learn_templates, normalise_path
from salesnest.plans.lineage import materialize

DEFAULT_SETTINGS = TreeSettings()
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = DEFAULT_SETTINGS,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``purity``.

    ``is_bad`` is a boolean label, or null for unlabelled rows. Templates are learned from and
    applied to all rows, labelled or not. Duplicate rows are counted individually.

    Null URLs and URLs without ``://`` get an empty host and path. Ties between equally long rules
    go to the longer host, then to ``block``. URLs are not truncated, empty input produces empty
    output, and existing columns with the added names are replaced.
    """
    host = ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))
    path = regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)
    url_parts = (
        host.alias("host"),
        path.alias("path"),
        normalise_path(path).alias("shape"),
    )
    templates = learn_templates(
        pages.select(*url_parts, is_bad.cast("boolean").alias("bad")), settings
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    prediction = when(col("purity") >= settings.reject_at, "block").otherwise("allow")
    added_columns = ("host", "path", "rule", "verdict", "template", "purity")
    passthrough_columns = [
        quoted(name) for name in pages.columns if name.lower() not in added_columns
    ]
    return (
        pages.select(struct(*passthrough_columns).alias("row"), *url_parts)
        .join(materialize(templates, "path-templates"), ["host", "shape"], "left")
        .withColumns(
            {"rule": rule["name"], "verdict": coalesce(rule["verdict"], prediction)}
        )
        .select("row.*", *added_columns)
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict

    def build_match_expr(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path).alias("name")
        return when(is_match, struct(name, lit(rule.verdict).alias("verdict")))

    match_exprs = map(build_match_expr, sorted(rules, key=precedence, reverse=True))
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
