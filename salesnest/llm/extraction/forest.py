"""Store the DOM trees of many pages as flat arrays and compute their node features."""

from collections.abc import Sequence
from enum import IntEnum

import numpy as np

from salesnest.llm.batches import sizes_to_offsets, expand_run_indices
from salesnest.llm.extraction.dom import Mark, Node, Role

# A node's location relative to the marked-up main content; UNMARKED if the page marks none.
Zone = IntEnum("Zone", "UNMARKED OUTSIDE INSIDE CHROME", start=0)
# A node's location relative to the element that contains most of the page's non-link text.
Core = IntEnum("Core", "NONE OUTSIDE ABOVE INSIDE", start=0)

LENGTH_BIN_EDGES = (10, 30, 80, 200, 800)
LINK_DENSITY_BIN_EDGES = (0.05, 0.3, 0.6)
FEATURE_SIZES = {
    "role": len(Role),
    "zone": len(Zone),
    "core": len(Core),
    "length": len(LENGTH_BIN_EDGES) + 1,
    "links": len(LINK_DENSITY_BIN_EDGES) + 1,
    "sentences": 2,
    "style": 4096,
}
CORE_SHARE, STORY_SHARE = 0.7, 0.15
SENTENCE_ENDS = tuple('.!?…。"”»')


class Forest:
    """Arrays with an entry for every node of every page. ``levels`` lists the nodes by depth."""

    def __init__(self, pages: Sequence[Sequence[Node]]):
        sizes = np.array([len(page) for page in pages])
        *numeric_fields, self.texts = zip(*(node for page in pages for node in page))
        parent, depth, self.role, self._style, self.mark, self._own_links = map(
            np.array, numeric_fields
        )
        self.firsts = sizes_to_offsets(sizes)
        self.root = self.firsts[expand_run_indices(sizes)[0]]
        self.parent = parent + self.root
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        self.own_chars = np.array([len(text) for text in self.texts])
        self.chars = self.below(self.own_chars)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        sums = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in ``mask``."""
        mask = mask.copy()
        for level in self.levels[1:]:
            mask[level] |= mask[self.parent[level]]
        return mask

    def zones(self, mark: np.ndarray) -> np.ndarray:
        """Return each node's ``Zone``. Content is the articles, falling back to main elements."""
        landmarks = self.below((self.role == Role.TITLE) | (mark == Mark.MAIN))
        # A form or a "has-sidebar" element around the whole page is a wrapper, not boilerplate.
        is_wrapper = (landmarks > 0) & (landmarks == landmarks[self.root])
        is_wrapper = (
            is_wrapper & (2 * self.chars > self.chars[self.root])
        ) | self._is_whole_page(mark)
        in_article, in_main = (
            self.within(mark == kind) for kind in (Mark.ARTICLE, Mark.MAIN)
        )
        is_page_header = (mark == Mark.HEADER) & ~in_article & ~in_main
        in_chrome = self.within(((mark == Mark.CHROME) | is_page_header) & ~is_wrapper)
        non_chrome_chars = self.own_chars * ~in_chrome
        has_article, has_main = (
            4 * self.below(non_chrome_chars * mask)[self.root]
            > self.below(non_chrome_chars)[self.root]
            for mask in (in_article, in_main)
        )
        in_content = np.where(has_article, in_article, in_main)
        conditions = [in_chrome, ~has_article & ~has_main, in_content]
        return np.select(
            conditions, [Zone.CHROME, Zone.UNMARKED, Zone.INSIDE], Zone.OUTSIDE
        )

    def features(self, mark: np.ndarray) -> np.ndarray:
        """Return a (node, feature) matrix of indices into the combined feature space."""
        zone = self.zones(mark)
        chars = np.maximum(self.chars, 1)
        ends_sentence = np.array([text.endswith(SENTENCE_ENDS) for text in self.texts])
        values = {
            "role": np.where(self.role == Role.RUN, self.role[self.parent], self.role),
            "zone": zone,
            "core": self._core(
                (self.own_chars - self._own_links) * (zone != Zone.CHROME)
            ),
            "length": np.digitize(self.chars, LENGTH_BIN_EDGES),
            "links": np.digitize(
                self.below(self._own_links) / chars, LINK_DENSITY_BIN_EDGES
            ),
            "sentences": 2 * self.below(self.own_chars * ends_sentence) > chars,
            "style": self._style % FEATURE_SIZES["style"],
        }
        return np.stack(
            [feature_offset(name) + values[name] for name in FEATURE_SIZES], axis=1
        )

    def _is_whole_page(self, mark: np.ndarray) -> np.ndarray:
        return (self.chars == self.chars[self.root]) & (
            self.below(mark == Mark.ARTICLE) > 0
        )

    def _core(self, non_link_chars: np.ndarray) -> np.ndarray:
        """Classify nodes relative to the core: the deepest container with most non-link text.

        If a container has both a title and enough body text, only its text is counted, so that a
        long comment thread below cannot outweigh the article.
        """
        is_container = np.isin(self.role, (Role.BOX, Role.ITEM, Role.PAGE))
        in_title = self.within(self.role == Role.TITLE)
        title_chars = self.below(non_link_chars * in_title)
        body_chars = self.below(non_link_chars * ~in_title)
        has_title_and_body = (
            is_container
            & (title_chars > 0)
            & (body_chars > STORY_SHARE * body_chars[self.root])
        )
        content_chars = self.below(
            non_link_chars
            * self._within_deepest(has_title_and_body | (self.role == Role.PAGE))
        )
        contains_core = is_container & (
            content_chars > CORE_SHARE * content_chars[self.root]
        )
        conditions = [
            self._within_deepest(contains_core),
            contains_core,
            content_chars[self.root] > 0,
        ]
        return np.select(conditions, [Core.INSIDE, Core.ABOVE, Core.OUTSIDE], Core.NONE)

    def _within_deepest(self, mask: np.ndarray) -> np.ndarray:
        return self.within(mask & (self.below(mask) == 1))


def feature_offset(name: str) -> int:
    """Return the index of a feature's first value in the combined feature space."""
    return int(
        sizes_to_offsets([*FEATURE_SIZES.values()])[[*FEATURE_SIZES].index(name)]
    )
