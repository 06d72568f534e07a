"""A generative model that infers labels from noisy labelling functions (data programming).

Each labelling function (LF) fires or abstains. Given the latent class, it depends on at most one
other LF: the dependencies are the strongest conditional correlations that form no cycle (Chow and
Liu, 1968). This avoids counting correlated LFs as independent evidence.
"""

from dataclasses import dataclass

import numpy as np

# LFs with a weaker conditional correlation are treated as independent.
MIN_CORRELATION = 0.2

_ITERATIONS = 50


def _conditional_correlations(
    votes: np.ndarray, weights_by_class: np.ndarray
) -> np.ndarray:
    """Return the correlation matrix of the LFs, conditioned on the class."""
    covariance = np.zeros((votes.shape[1],) * 2)
    for weights in weights_by_class.T:
        centred = votes - weights @ votes / max(weights.sum(), 1e-12)
        covariance += centred.T @ (centred * weights[:, None])
    std = np.sqrt(np.diag(covariance)) + 1e-6
    return covariance / np.outer(std, std)


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of strong correlations, or -1."""
    n_lfs = len(correlations)
    parents = np.full(n_lfs, -1)
    best_corr = np.full(n_lfs, MIN_CORRELATION)
    unvisited = np.ones(n_lfs, bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_corr[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (correlations[node] > best_corr)
        parents[improved], best_corr[improved] = node, correlations[node][improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the generative label model.

    ``fire_rates[class, parent's vote, LF]`` is the probability that the LF fires. ``accuracies`` is
    the fraction of each LF's votes that are correct, and ``correlations`` holds the within-class
    correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        lf_classes: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote patterns and their counts using expectation maximisation.

        ``labels`` holds each pattern's class, or NaN if unknown. Labelled patterns anchor the
        classes, so the total unlabelled weight is capped at the total labelled weight.
        ``lf_classes`` is the class that each LF votes for.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        if is_labelled.any() and counts[~is_labelled].sum() > counts[is_labelled].sum():
            weights[~is_labelled] *= (
                counts[is_labelled].sum() / counts[~is_labelled].sum()
            )
        posterior = np.where(votes @ (2 * lf_classes - 1) > 0, 0.9, 0.01)
        parents = np.full(votes.shape[1], -1)
        for iteration in range(2 * _ITERATIONS):
            posterior = np.where(is_labelled, labels, posterior)
            weights_by_class = weights[:, None] * np.stack(
                [1 - posterior, posterior], axis=1
            )
            model = cls._estimate(votes, weights_by_class, parents, lf_classes)
            posterior = model.posterior(votes)
            # Learn dependencies only after the class estimates have stabilised without them.
            if iteration >= _ITERATIONS:
                parents = _maximum_spanning_forest(model.correlations)
        return model

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        weights_by_class: np.ndarray,
        parents: np.ndarray,
        lf_classes: np.ndarray,
    ) -> "LabelModel":
        total_weight = weights_by_class.sum()
        # Smooth towards each LF's marginal rate with a pseudocount of one, so that an LF that
        # never fires contributes no evidence.
        marginal_rates = (weights_by_class.sum(axis=1) @ votes + 0.01) / (
            total_weight + 1
        )
        parent_votes = _parent_votes(votes, parents)
        rates = [
            (weights_by_class.T @ (votes & mask) + marginal_rates)
            / (weights_by_class.T @ mask + 1)
            for mask in (~parent_votes, parent_votes)
        ]
        fire_counts = weights_by_class.T @ votes
        correct_counts = np.where(lf_classes == 1, fire_counts[1], fire_counts[0])
        return cls(
            prior=(weights_by_class[:, 1].sum() + 0.01) / (total_weight + 1),
            parents=parents,
            fire_rates=np.stack(rates, axis=1),
            accuracies=(correct_counts + 0.5) / (fire_counts.sum(axis=0) + 1),
            correlations=_conditional_correlations(votes, weights_by_class),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        parent_votes = _parent_votes(votes, self.parents).astype(int)
        rates = self.fire_rates[:, parent_votes, np.arange(votes.shape[1])]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_odds = (
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.prior / (1 - self.prior))
        )
        return np.exp(-np.logaddexp(0, -log_odds))
