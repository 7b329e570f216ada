"""A second-order factorisation machine on sparse rows (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from cohortwise.llm.arrays import lengths_to_offsets, concat_ranges

BATCH_ROWS = 64
# Factors interact with every other feature in a row, so they use a lower learning rate.
WEIGHT_RATE, FACTOR_RATE = 0.3, 0.03
INITIAL_SQUARES = 0.1
L2_PENALTY = 0.005


@dataclass(frozen=True)
class SparseRows:
    """Rows of (feature, value) entries in compressed sparse row (CSR) format. No row is empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins.astype(np.float64))


@dataclass
class FactorisationMachine:
    """``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``; ``v = factors.T``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        # Pairwise interactions sum to 0.5 * (square of the sum - sum of the squares).
        pairwise = 0.5 * sum(sums**2 - rows.sums(terms**2))
        linear = rows.sums(self.weights[rows.features] * rows.values)
        return self.bias + linear + pairwise, terms, sums

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute each row's log-odds in time linear in its number of entries."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return (bias gradient, active features, weight/factor gradients) for summed log-loss."""
        margins, terms, sums = self._forward(rows)
        errors = (sigmoid(margins) - labels).astype(np.float32)
        lengths = np.diff(rows.offsets)
        weight_grad = np.repeat(errors, lengths) * rows.values
        factor_grads = (np.repeat(sums, lengths, axis=1) - terms) * weight_grad
        active, inverse = np.unique(rows.features, return_inverse=True)
        grads = [
            np.bincount(inverse, grad, len(active))
            for grad in (weight_grad, *factor_grads)
        ]
        return float(errors.sum()), active, np.array(grads)


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    width: int,
    rank: int,
    steps: int,
    l1: float,
    seed: int,
) -> FactorisationMachine:
    """Minimise log-loss with AdaGrad, averaging the parameters over the last half of ``steps``.

    The ``l1`` penalty keeps most coefficients at zero to avoid overfitting to rare features.
    If all labels are non-zero, every score is 1; if all are zero, every score is 0.
    """
    params = np.zeros((1 + rank, width), np.float32)
    if labels.all() or not labels.any():
        return FactorisationMachine(
            np.inf if labels.all() else -np.inf, params[0], params[1:]
        )
    rng = np.random.default_rng(seed)
    params[1:] = rng.normal(0, 0.01, (rank, width))
    prior_log_odds = float(np.log(labels.mean() / (1 - labels.mean())))
    model = FactorisationMachine(prior_log_odds, params[0], params[1:])
    grad_sq_sums = np.full_like(params, INITIAL_SQUARES)
    bias_grad_sq_sum = INITIAL_SQUARES
    params_sum, biases = np.zeros_like(params), []
    learning_rates = np.array([WEIGHT_RATE] + [FACTOR_RATE] * rank)[:, None]
    for step in range(steps):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        bias_grad, active, grads = model.gradients(rows.take(batch), labels[batch])
        current = params.take(active, axis=1)
        grads += L2_PENALTY * current
        grad_sq_sums[:, active] = active_sq_sums = (
            grad_sq_sums.take(active, axis=1) + grads**2
        )
        step_sizes = learning_rates / np.sqrt(active_sq_sums)
        updated = current - step_sizes * grads
        params[:, active] = updated - np.clip(
            updated, -l1 * step_sizes, l1 * step_sizes
        )
        bias_grad_sq_sum += bias_grad**2
        model.bias -= WEIGHT_RATE * bias_grad / bias_grad_sq_sum**0.5
        if step >= steps // 2:
            params_sum += params
            biases.append(model.bias)
    params_sum /= len(biases)
    return FactorisationMachine(float(np.mean(biases)), params_sum[0], params_sum[1:])
