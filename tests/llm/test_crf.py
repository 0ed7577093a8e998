from itertools import pairwise, product

import numpy as np
import pytest

from hazardlake.llm import crf
from hazardlake.llm.crf import LinearChainCRF, fit_crf


def enumerate_label_sequences(model, features):
    """Return all possible label sequences for one input sequence, with their probabilities."""
    paths = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(path)) for path in paths
    ]
    weights = np.exp(paths @ (features @ model.weights) + transition_scores)
    return paths, weights / weights.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 1, 2, 0, 7, 4, 3, 0])
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(17, 3))
    sequences = [seq for seq in np.split(features, np.cumsum(lengths)) if len(seq)]
    expected = [
        probs @ paths
        for paths, probs in (enumerate_label_sequences(model, seq) for seq in sequences)
    ]
    assert model.marginals(features, lengths) == pytest.approx(np.concatenate(expected))


def test_large_batch_marginals_match_per_sequence_marginals():
    rng = np.random.default_rng(2)
    lengths = np.array([30_000, 0, 2_768, 1, 70_000, 5, 0, 40_000])
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    expected = [
        model.marginals(seq, np.array([len(seq)]))
        for seq in np.split(features, np.cumsum(lengths))
    ]
    assert np.allclose(model.marginals(features, lengths), np.concatenate(expected))


def test_marginals_are_numerically_stable_for_long_sequence_with_extreme_scores():
    features = np.random.default_rng(0).choice([-1e6, 1e6], size=(500_000, 1))
    marginals = LinearChainCRF(np.ones(1), np.eye(2) * 5).marginals(
        features, np.array([len(features)])
    )
    assert marginals == pytest.approx((features[:, 0] > 0).astype(float), abs=1e-6)


@pytest.mark.parametrize("positions_at_once", [7, 1000])
def test_fit_maximises_penalised_log_likelihood(positions_at_once, monkeypatch):
    monkeypatch.setattr(crf, "_POSITIONS_AT_ONCE", positions_at_once)
    rng = np.random.default_rng(1)
    lengths = np.full(30, 4)
    features = rng.normal(size=(120, 2))
    labels = features[:, 0] + rng.normal(size=120) > 0

    def penalised_log_likelihood(params):
        model = LinearChainCRF(params[4:], params[:4].reshape(2, 2))
        total = -params @ params / 2
        for seq_features, seq_labels in zip(
            np.split(features, 30), np.split(labels, 30), strict=True
        ):
            paths, probs = enumerate_label_sequences(model, seq_features)
            total += np.log(probs[(paths == seq_labels).all(axis=1)].item())
        return total

    fitted = fit_crf(features, lengths, labels, penalty=1)
    best_params = np.concatenate([fitted.transitions.ravel(), fitted.weights])
    assert all(
        penalised_log_likelihood(best_params + step)
        < penalised_log_likelihood(best_params)
        for step in np.vstack([np.eye(6), -np.eye(6)]) * 0.05
    )
