"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Bags are labelled but their instances are not. Each instance `x` is encoded as `h = tanh(x W + b)`
and weighted by a softmax of `w . (tanh(h V) * sigmoid(h U))` over its bag. The weighted sum of the
encodings is scored by a logistic unit, and the network is trained end to end on the bag labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from storeatlas.llm.batches import sizes_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and Adam optimiser settings."""

    encoding: int = 24
    attention: int = 12
    steps: int = 1200
    bags_per_step: int = 128
    learning_rate: float = 0.02
    penalty: float = 0.001
    seed: int = 0


class ForwardResult(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` are per bag; the rest are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Trained network weights and the feature means used to centre the inputs."""

    centre: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> AttentionModel:
        """Train on bags `instances[offsets[i]:offsets[i + 1]]`. With no bags, all scores are 0.5."""
        rng = np.random.default_rng(config.seed)
        weights = init_weights(instances.shape[1], config, rng)
        if not len(labels):
            return cls(np.zeros(instances.shape[1]), weights)
        centre = instances.mean(axis=0, dtype=float)
        sizes = np.diff(offsets)
        moment1, moment2 = (
            {name: 0 * value for name, value in weights.items()} for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            bag_idx = rng.integers(len(labels), size=config.bags_per_step)
            batch = instances[concat_ranges(offsets[bag_idx], sizes[bag_idx])] - centre
            grads = compute_gradients(
                weights, batch, sizes_to_offsets(sizes[bag_idx]), labels[bag_idx]
            )
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, grad in grads.items():
                grad = grad + config.penalty * weights[name]
                moment1[name] += 0.1 * (grad - moment1[name])
                moment2[name] += 0.001 * (grad**2 - moment2[name])
                denominator = np.sqrt(moment2[name] / (1 - 0.999**step)) + 1e-8
                weights[name] -= (
                    learning_rate * moment1[name] / (1 - 0.9**step) / denominator
                )
        return cls(centre, weights)

    def apply(self, instances: np.ndarray, offsets: np.ndarray) -> ForwardResult:
        """Compute instance attention weights and bag scores. Bags must be non-empty."""
        return forward(self.weights, instances - self.centre, offsets)


def init_weights(
    num_features: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    """Initialise the hidden layers randomly, and the biases and output layer to zero."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(size=shape) / np.sqrt(shape[0])

    return {
        "encoder": init_layer(num_features, config.encoding),
        "encoder_bias": np.zeros(config.encoding),
        "content": init_layer(config.encoding, config.attention),
        "gate": init_layer(config.encoding, config.attention),
        "attention": init_layer(config.attention),
        "output": np.zeros(config.encoding),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> ForwardResult:
    """Run a forward pass over a batch of bags."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    attention = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardResult(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean bag cross-entropy with respect to every weight."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, instances, offsets
    )
    bag_idx = np.repeat(np.arange(len(labels)), np.diff(offsets))
    d_logit = (scores - labels) / len(labels)
    d_instance_logit = attention * d_logit[bag_idx]
    d_energy = d_instance_logit * ((encoded - pooled[bag_idx]) @ weights["output"])
    d_gated = np.outer(d_energy, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (1 - encoded**2) * (
        np.outer(d_instance_logit, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_energy,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
