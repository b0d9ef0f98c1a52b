"""Filter URLs by explicit rules and by a learned tree of path templates for each host."""

from salesnest.llm.urls.filtering import UrlRule, filter_urls
from salesnest.llm.urls.templates import TreeSettings

__all__ = ["TreeSettings", "UrlRule", "filter_urls"]
