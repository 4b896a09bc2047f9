"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word vectors, laid out time first, and returns one probability per
window. ``Network`` holds the weights; ``train`` fits them by Adam with gradients taken
through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """``inputs``/``bias``: word vector to both directions' gates (update, reset, new);
    ``recur``: one hidden-to-gates matrix per direction; ``attend``, ``weigh``: scores of
    the hidden states for pooling and for the output."""

    inputs: np.ndarray
    bias: np.ndarray
    recur: np.ndarray
    attend: np.ndarray
    weigh: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, size: int, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
        return cls(draw(size, 6 * HIDDEN), np.zeros(6 * HIDDEN, np.float32), draw(2, HIDDEN, 3 * HIDDEN), draw(2 * HIDDEN), draw(2 * HIDDEN), np.zeros(1, np.float32))

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, for both directions."""
        return vectors @ self.inputs + self.bias

    def read(self, gates: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states ``(time, window, 2 * HIDDEN)``; ``real`` marks steps that hold a
        word, others leave the state as it is. ``keep`` collects what training needs."""
        steps, n, h = gates.shape[0], gates.shape[1], HIDDEN
        states = np.zeros((steps, n, 2 * h), np.float32)
        for way in (0, 1):
            state = np.zeros((n, h), np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                x, u = gates[t, :, 3 * h * way : 3 * h * (way + 1)], state @ self.recur[way]
                zr = _sigmoid(x[:, : 2 * h] + u[:, : 2 * h])
                z, r = zr[:, :h], zr[:, h:]
                new = 2 * _sigmoid(2 * (x[:, 2 * h :] + r * u[:, 2 * h :])) - 1
                move = (1 - z) * real[t, :, None]
                if keep is not None:
                    keep.append((way, t, state, z, r, new, u[:, 2 * h :]))
                state = state + move * (new - state)
                states[t, :, h * way : h * (way + 1)] = state
        return states

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each window, the attention on its steps and the pooled state."""
        score = np.where(real > 0, states @ self.attend, -30)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        return _sigmoid(pooled @ self.weigh + self.offset[0]), share, pooled

    def predict(self, gates: np.ndarray, real: np.ndarray) -> np.ndarray:
        return self.pool(self.read(gates, real), real)[0]

    def gradients(self, vectors: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean cross-entropy for the weights and for the word vectors."""
        h, keep = HIDDEN, []
        states = self.read(self.gates(vectors), real, keep)
        prob, share, pooled = self.pool(states, real)
        off = ((prob - labels) / len(labels)).astype(np.float32)
        toward = off[:, None] * self.weigh
        by_step = np.einsum("nh,tnh->tn", toward, states)
        d_score = share * (by_step - (share * by_step).sum(axis=0))
        d_states = share[:, :, None] * toward + d_score[:, :, None] * self.attend
        grads = {"weigh": off @ pooled, "offset": off.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", d_score, states), "recur": np.zeros_like(self.recur)}
        d_gates = np.zeros((*real.shape, 6 * h), np.float32)
        carried, way_now = np.zeros((len(labels), h), np.float32), 1
        for way, t, before, z, r, new, u_new in reversed(keep):
            if way != way_now:
                carried, way_now = np.zeros_like(carried), way
            d = carried + d_states[t, :, h * way : h * (way + 1)]
            on = real[t, :, None]
            d_new = d * (1 - z) * on * (1 - new * new)
            d_z = d * (before - new) * on * z * (1 - z)
            d_r = d_new * u_new * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
            grads["recur"][way] += before.T @ d_u
            carried = d * (1 - (1 - z) * on) + d_u @ self.recur[way].T
            d_gates[t, :, 3 * h * way : 3 * h * (way + 1)] = np.concatenate([d_z, d_r, d_new], axis=1)
        flat = d_gates.reshape(-1, 6 * h)
        grads["inputs"] = vectors.reshape(-1, vectors.shape[2]).T @ flat
        grads["bias"] = flat.sum(axis=0)
        return grads, d_gates @ self.inputs.T


class Adam:
    """Step sizes that follow the running mean and spread of each weight's gradient."""

    def __init__(self, rate: float):
        self.rate, self.seen, self.step = rate, {}, 0

    def update(self, weights: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, g in grads.items():
            mean, square = self.seen.setdefault(name, (np.zeros_like(g), np.zeros_like(g)))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            scale = np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
            weights[name] -= (self.rate * scale * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)


def train(network: Network, table: np.ndarray, rows: np.ndarray, fixed: np.ndarray, real: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.01, seed: int = 7) -> None:
    """Fit the network and the word vectors in ``table``, both changed in place.

    A step's input is ``table[rows]`` beside ``fixed``; all three have time first."""
    rng, adam = np.random.default_rng(seed), Adam(rate)
    weights = vars(network) | {"table": table}
    size = table.shape[1]
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), batch):
            at = order[lo : lo + batch]
            vectors = np.concatenate([table[rows[:, at]], fixed[:, at]], axis=2)
            grads, by_vector = network.gradients(vectors, real[:, at], labels[at])
            grads["table"] = np.zeros_like(table)
            np.add.at(grads["table"], rows[:, at], by_vector[:, :, :size])
            adam.update(weights, grads)
