"""Weak supervision label model that estimates rule accuracies from their agreement alone (Dawid and Skene, 1979).

Each document's latent class is either good or one of several fault types. Votes are conditionally independent given
the class, and abstentions carry no information. A single class for all bad documents would not work: fault types have
little in common, so it would fit one of them and classify the others as good. The input is a count per vote pattern,
so its size depends on the number of rules rather than the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: the fraction of good documents, and how often a rule votes BAD on documents with and without a fault it
# targets. Without these, a corpus of only good documents would still be split into classes.
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_TRUE_POSITIVE_RATE = 0.6
_PRIOR_FALSE_POSITIVE_RATE = 0.05
# The prior's pseudo-count is a fixed number of documents plus a fraction of the corpus, so it matters at any scale.
_PRIOR_DOCUMENTS = 20
_PRIOR_SHARE = 0.03

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and, per class and rule, the fraction of cast votes that are BAD (``objections``).

    Class 0 represents good documents, and the remaining classes correspond to ``faults``.
    """

    faults: Sequence[str]
    shares: np.ndarray
    objections: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The fraction of cast votes that are correct, per class and rule."""
        return np.vstack([1 - self.objections[0], self.objections[1:]])

    @property
    def vote_chances(self) -> np.ndarray:
        """The likelihood factors for BAD, ABSTAIN and GOOD votes, per class and rule."""
        return np.stack(
            [self.objections, np.ones_like(self.objections), 1 - self.objections],
            axis=-1,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of ``votes``, with shape (classes, rows)."""
        joint = self.shares[:, None] * self.vote_chances[
            :, np.arange(votes.shape[1]), votes - BAD
        ].prod(axis=-1)
        return joint / joint.sum(axis=0)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    rule_faults: Sequence[Collection[str]],
) -> LabelModel:
    """Fit the maximum a posteriori model by expectation-maximization. Return the prior if there are no votes.

    ``rule_faults`` lists the fault types that each rule is designed to detect.
    """
    patterns = sorted(pattern_counts)
    faults = sorted(set().union(*rule_faults))
    votes = np.array(patterns, int).reshape(len(patterns), len(rule_faults))
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)

    is_target = np.array(
        [[fault in targets for targets in rule_faults] for fault in (None, *faults)]
    )
    shares = np.array(
        [_PRIOR_GOOD_SHARE, *((1 - _PRIOR_GOOD_SHARE) / len(faults) for _ in faults)]
    )
    model = prior = LabelModel(
        faults,
        shares,
        np.where(is_target, _PRIOR_TRUE_POSITIVE_RATE, _PRIOR_FALSE_POSITIVE_RATE),
    )
    prior_weight = _PRIOR_DOCUMENTS + _PRIOR_SHARE * counts.sum()
    for _ in range(_MAX_ITERATIONS):
        expected_counts = model.posterior(votes) * counts
        shares = (expected_counts.sum(axis=1) + prior_weight * prior.shares) / (
            counts.sum() + prior_weight
        )
        num_votes = expected_counts @ (votes != ABSTAIN)
        num_bad = expected_counts @ (votes == BAD)
        previous = model
        model = LabelModel(
            faults,
            shares,
            (num_bad + prior_weight * prior.objections) / (num_votes + prior_weight),
        )
        if np.abs(model.objections - previous.objections).max() < _TOLERANCE:
            break
    return model
