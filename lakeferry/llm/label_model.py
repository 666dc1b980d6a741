"""A generative label model for noisy labeling functions (LFs), fitted on vote pattern counts.

Given a document's latent class, each LF fires at its own rate, which may also depend on one parent
LF so that correlated LFs aren't double-counted. Rates are estimated by expectation maximisation
(Ratner et al., "Data programming", 2016). Dependencies are added greedily, strongest correlation
first, as long as they significantly improve the log-likelihood.
"""

from dataclasses import dataclass

import numpy as np

# Smoothing pseudo-counts for firing in class 0 and class 1; abstaining has a pseudo-count of 1.
_PSEUDO_COUNTS = np.array([0.1, 1.0])[:, None, None]
_ITERATIONS = 30


@dataclass(frozen=True)
class LabelModel:
    """A fitted model with ``rates[class, lf, parent_vote]``. ``parents`` is -1 for root LFs."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and vote row (0: abstained, 1: fired)."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        log_priors = np.log([[1 - self.prior], [self.prior]])
        return log_priors + np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        negative, positive = self.log_joint(votes)
        return np.exp(positive - np.logaddexp(negative, positive))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _find_root(parents: np.ndarray, node: int) -> int:
    return node if parents[node] < 0 else _find_root(parents, parents[node])


def _link_trees(parents: np.ndarray, parent: int, child: int) -> np.ndarray:
    """Re-root the tree containing ``child`` at that node and attach it under ``parent``."""
    parents = parents.copy()
    while child >= 0:
        parents[child], parent, child = parent, child, parents[child]
    return parents


@dataclass(frozen=True)
class _VoteStatistics:
    votes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    trust: float

    def masses(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the expected document count for each class and vote pattern."""
        probabilities = np.where(np.isnan(self.labels), probabilities, self.labels)
        return np.stack([1 - probabilities, probabilities]) * self.counts

    def fit(self, probabilities: np.ndarray, parents: np.ndarray) -> LabelModel:
        parent_votes = _get_parent_votes(self.votes, parents)
        for _ in range(_ITERATIONS):
            weights = self.masses(probabilities)
            totals = np.stack(
                [weights @ (parent_votes == vote) for vote in (0, 1)], axis=2
            )
            fired = np.stack(
                [weights @ ((parent_votes == vote) * self.votes) for vote in (0, 1)],
                axis=2,
            )
            totals[0] *= 1 + self.trust
            prior = (weights[1].sum() + 0.5) / (weights.sum() + 2)
            model = LabelModel(
                prior, parents, (fired + _PSEUDO_COUNTS) / (totals + _PSEUDO_COUNTS + 1)
            )
            probabilities = model.posterior(self.votes)
        return model

    def log_likelihood(self, model: LabelModel) -> float:
        negative, positive = model.log_joint(self.votes)
        labeled = np.where(self.labels, positive, negative)
        marginal = np.logaddexp(negative, positive)
        return self.counts @ np.where(np.isnan(self.labels), marginal, labeled)

    def correlations(self, model: LabelModel) -> np.ndarray:
        """Return within-class LF correlations, with 0 for pairs in the same dependency tree."""
        covariance = 1e-9 * np.eye(len(model.parents))
        for weights in self.masses(model.posterior(self.votes)):
            centred = self.votes - weights @ self.votes / (weights.sum() + 1e-9)
            covariance += (centred.T * weights) @ centred
        roots = np.array(
            [_find_root(model.parents, node) for node in range(len(model.parents))]
        )
        std_devs = np.sqrt(covariance.diagonal())
        return covariance / np.outer(std_devs, std_devs) * (roots[:, None] != roots)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_probabilities: np.ndarray,
    accuracy_prior: float = 0.0,
) -> LabelModel:
    """Fit the label model to distinct vote patterns.

    Args:
        counts: the number of documents with each pattern.
        labels: the class of each pattern, or NaN if unlabeled. All may be unlabeled.
        initial_probabilities: a rough probability of class 1 per pattern, which determines which
            latent class is the positive one.
        accuracy_prior: the strength of the prior that LFs are accurate, expressed as extra
            abstentions per class 0 document.
    """
    stats = _VoteStatistics(votes, counts, labels, accuracy_prior)
    model = stats.fit(initial_probabilities, np.full(votes.shape[1], -1))
    while (correlations := stats.correlations(model)).max() > 0:
        pair = np.unravel_index(correlations.argmax(), correlations.shape)
        candidate = stats.fit(model.posterior(votes), _link_trees(model.parents, *pair))
        if stats.log_likelihood(candidate) - stats.log_likelihood(model) < np.log(
            counts.sum() + 2
        ):
            break
        model = candidate
    return model
