"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Chain = Sequence[Collection[str]]

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.15


def forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label 1 marginal probabilities and expected transition counts for padded chains.

    `scores[t, c]` is the emission score of label 1 at position t of chain c. `mask[t, c]` is false
    for padding.
    """
    exp_trans = np.exp(transitions)
    emissions = np.exp(np.stack([-scores, scores], axis=-1) / 2)
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    for t in range(len(emissions)):
        alpha = emissions[t] * (forward[t - 1] @ exp_trans if t else 1)
        forward[t] = alpha / alpha.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in reversed(range(1, len(emissions))):
        weighted_beta = emissions[t] * backward[t]
        beta = weighted_beta @ exp_trans.T
        norm = (forward[t - 1] * beta).sum(axis=1, keepdims=True)
        expected += exp_trans * (
            (forward[t - 1] * mask[t, :, None] / norm).T @ weighted_beta
        )
        backward[t - 1] = np.where(mask[t, :, None], beta / norm, 1)
    return forward[..., 1] * backward[..., 1], expected


@dataclass(frozen=True)
class ChainCRF:
    """A binary CRF defined by feature weights for label 1 and label transition scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        penalty: float = 0.5,
    ) -> "ChainCRF":
        """Fit the model by maximising the L2-regularised conditional log-likelihood with Adam."""
        items = [item for chain in chains for item in chain]
        if not items:
            raise ValueError("there is nothing to learn from")
        vocab = {name: k for k, name in enumerate(sorted(set().union(*items)))}
        feature_ids = np.fromiter(
            (vocab[name] for item in items for name in item), np.int64
        )
        item_ids = np.repeat(np.arange(len(items)), [len(item) for item in items])
        lengths = np.array([len(chain) for chain in chains])
        mask = np.arange(lengths.max()) < lengths[:, None]
        targets = np.zeros(mask.shape, int)
        scores = np.zeros(mask.shape)
        targets[mask] = [label for chain in labels for label in chain]
        observed = np.bincount(
            (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
        )

        params, avg, avg_sq = np.zeros((3, len(vocab) + 4))
        for step in range(1, _TRAINING_STEPS + 1):
            scores[mask] = np.bincount(item_ids, params[feature_ids], len(items))
            marginals, expected = forward_backward(
                scores.T, mask.T, params[-4:].reshape(2, 2)
            )
            errors = np.bincount(
                feature_ids, (targets - marginals.T)[mask][item_ids], len(vocab)
            )
            grad = np.append(errors, observed - expected.ravel()) - penalty * params
            avg = 0.9 * avg + 0.1 * grad
            avg_sq = 0.9 * avg_sq + 0.1 * grad**2
            params += (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * avg
                / (np.sqrt(avg_sq) + 1e-9)
            )
        return cls(
            dict(zip(vocab, params.tolist())), params[-4:].reshape(2, 2).tolist()
        )

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        (t00, t01), (t10, t11) = self.transitions
        score_0 = score_1 = 0.0
        backpointers = []
        for position, item in enumerate(chain):
            if position:
                path_scores = (score_0 + t00, score_1 + t10), (
                    score_0 + t01,
                    score_1 + t11,
                )
                backpointers.append([from_1 > from_0 for from_0, from_1 in path_scores])
                score_0, score_1 = map(max, path_scores)
            score_1 += sum(self.weights.get(name, 0.0) for name in item)
        labels = [score_1 > score_0] if chain else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]
