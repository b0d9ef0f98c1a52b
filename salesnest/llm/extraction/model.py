"""A conditional random field (CRF) that labels each DOM tree node as content or boilerplate."""

from typing import NamedTuple

import numpy as np

from salesnest.llm.extraction.dom import Mark, Role
from salesnest.llm.extraction.forest import (
    FEATURE_SIZES,
    Core,
    Forest,
    Zone,
    feature_offset,
)
from salesnest.llm.optimizer import Adam

STEPS, LEARNING_RATE = 40, 0.15
# Priors: log-odds of content per feature value, and a bonus for matching parent and child states.
PRIOR_ODDS = {
    ("zone", Zone.CHROME): -9.0,
    ("zone", Zone.OUTSIDE): -4.0,
    ("zone", Zone.INSIDE): 6.0,
    ("core", Core.OUTSIDE): -1.5,
    ("core", Core.INSIDE): 1.5,
    ("links", FEATURE_SIZES["links"] - 1): -3.0,
    ("role", Role.TITLE): 3.0,
}
PRIOR_AGREEMENT = 1.0
PRIOR_PRECISION = 0.05


class TreeModel(NamedTuple):
    """Log-potentials: ``odds`` by feature value, ``edges`` by (role, parent state, node state)."""

    odds: np.ndarray
    edges: np.ndarray


def prior_model() -> TreeModel:
    """Return the prior model, used to initialise and regularise training."""
    log_odds = np.zeros(sum(FEATURE_SIZES.values()))
    for (feature, value), weight in PRIOR_ODDS.items():
        log_odds[feature_offset(feature) + value] = weight
    return TreeModel(log_odds, np.tile(PRIOR_AGREEMENT * np.eye(2), (len(Role), 1, 1)))


def compute_marginals(
    model: TreeModel, forest: Forest, features: np.ndarray
) -> np.ndarray:
    """Compute pairwise marginals, indexed by (node, parent state, node state); state 1 is content.

    Runs sum-product message passing from the leaves to the roots and back, one level at a time
    across all pages. Each root is treated as having a boilerplate parent.
    """
    edge_potentials = model.edges[forest.role]
    subtree_scores = np.zeros((len(features), 2))
    subtree_scores[:, 1] = model.odds[features].sum(axis=1)
    conditionals = np.empty_like(edge_potentials)
    for depth, level in reversed(list(enumerate(forest.levels))):
        joint = edge_potentials[level] + subtree_scores[level, None, :]
        message = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        conditionals[level] = np.exp(joint - message[:, :, None])
        if depth:
            np.add.at(subtree_scores, forest.parent[level], message)
    marginals = np.empty_like(edge_potentials)
    for depth, level in enumerate(forest.levels):
        parent_probs = (
            marginals[forest.parent[level]].sum(axis=1)
            if depth
            else np.array([[1.0, 0.0]])
        )
        marginals[level] = conditionals[level] * parent_probs[:, :, None]
    return marginals


def train(forest: Forest, is_content_run: np.ndarray) -> TreeModel:
    """Fit the CRF by regularised maximum likelihood.

    An element is labelled as content if most of its text is content. The data is augmented with
    copies of each page without content marks and without any marks, so that the model generalises
    to pages that lack them.
    """
    states = (
        2 * forest.below(forest.own_chars * is_content_run) > forest.chars
    ).astype(np.int64)
    nodes = np.arange(len(states))
    observed = np.zeros((len(states), 2, 2))
    observed[nodes, states[forest.parent] * (forest.parent != nodes), states] = 1
    chrome_only = np.where(forest.mark == Mark.CHROME, Mark.CHROME, Mark.NONE)
    feature_sets = [
        forest.features(mark) for mark in (forest.mark, chrome_only, 0 * forest.mark)
    ]
    model = prior_model()
    prior = prior_model()
    num_pages = len(forest.levels[0])
    optimizer = Adam(model)
    for step in range(STEPS):
        d_odds, d_edges = (
            PRIOR_PRECISION * (param - mean) for param, mean in zip(model, prior)
        )
        for features in feature_sets:
            errors = (compute_marginals(model, forest, features) - observed) / num_pages
            content_errors = np.repeat(errors[:, :, 1].sum(axis=1), features.shape[1])
            d_odds += np.bincount(features.ravel(), content_errors, len(d_odds))
            d_edges += [errors[forest.role == role].sum(axis=0) for role in Role]
        optimizer.step([d_odds, d_edges], LEARNING_RATE * (1 - step / STEPS))
    return model
