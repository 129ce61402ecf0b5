"""A gated-attention network for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of feature rows (instances). Each instance is encoded, gated attention pools the
encodings within each bag, and a logistic output layer scores the result. Only bags are labelled, so the attention
layer learns which instances matter.
"""

from typing import NamedTuple

import numpy as np

from tablegate.llm.kernels.arrays import sizes_to_offsets, expand_runs

ENCODED, GATED = 32, 16
BAGS_PER_STEP = 128
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.001
MOMENTUM, SQUARES_MOMENTUM = 0.9, 0.999

Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    bag: np.ndarray
    encoded: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(features: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (features, ENCODED),
        "value": (ENCODED, GATED),
        "gate": (ENCODED, GATED),
        "attention": (GATED,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        **weights,
        "encoder_bias": np.zeros(ENCODED),
        "output": np.zeros(ENCODED),
        "output_bias": np.zeros(1),
    }


def forward(weights: Weights, rows: np.ndarray, offsets: np.ndarray) -> Activations:
    """Run the forward pass to score each bag. Bags must be non-empty."""
    starts = offsets[:-1]
    bag_idx = expand_runs(np.diff(offsets))[0]
    encoded = np.tanh(rows @ weights["encoder"] + weights["encoder_bias"])
    value = np.tanh(encoded @ weights["value"])
    gate = _sigmoid(encoded @ weights["gate"])
    attn_logits = (value * gate) @ weights["attention"]
    exp_logits = np.exp(attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_idx])
    attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(bag_idx, encoded, value, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradients of the mean cross-entropy loss over the bags."""
    bag_idx, encoded, value, gate, attention, pooled, score = forward(
        weights, rows, offsets
    )
    d_logit = (score - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[bag_idx]
    d_attn_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_attn_logits, weights["attention"])
    d_value = d_gated * gate * (1 - value**2)
    d_gate = d_gated * value * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_value @ weights["value"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": rows.T @ d_encoded,
        "value": encoded.T @ d_value,
        "gate": encoded.T @ d_gate,
        "attention": (value * gate).T @ d_attn_logits,
        "encoder_bias": d_encoded.sum(axis=0),
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def fit(
    rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train with Adam and linear learning rate decay. With no bags, return initial weights that always score 0.5."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rows.shape[1], rng)
    if not len(labels):
        return weights
    mean = rows.mean(axis=0)
    scale = rows.std(axis=0) + 0.05
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(weight) for name, weight in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampled_bags = rng.integers(len(labels), size=BAGS_PER_STEP)
        sizes = offsets[sampled_bags + 1] - offsets[sampled_bags]
        bag_idx, positions = expand_runs(sizes)
        batch = (rows[offsets[sampled_bags][bag_idx] + positions] - mean) / scale
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - SQUARES_MOMENTUM**step)
            / (1 - MOMENTUM**step)
        )
        for name, gradient in compute_gradients(
            weights, batch, sizes_to_offsets(sizes), labels[sampled_bags]
        ).items():
            gradient += WEIGHT_DECAY * weights[name]
            exp_avg[name] += (1 - MOMENTUM) * (gradient - exp_avg[name])
            exp_avg_sq[name] += (1 - SQUARES_MOMENTUM) * (
                gradient**2 - exp_avg_sq[name]
            )
            weights[name] -= lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
    # Fold the standardisation into the first layer so that the weights apply to raw features.
    encoder = weights["encoder"] / scale[:, None]
    return {
        **weights,
        "encoder": encoder,
        "encoder_bias": weights["encoder_bias"] - mean @ encoder,
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
