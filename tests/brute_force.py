"""Single-node reference implementations used to verify the distributed algorithms."""

import math

import numpy as np
import pandas as pd


def find_nearest_neighbours(points: dict, k: int) -> dict:
    """Map each key to the (key, distance) pairs of its k nearest neighbours, excluding itself."""
    keys = sorted(points)
    matrix = np.array([points[key] for key in keys], float)
    neighbours = {}
    for index, key in enumerate(keys):
        sq_distances = ((matrix - matrix[index]) ** 2).sum(axis=1)
        order = np.argsort(sq_distances.round(6), kind="stable")
        neighbours[key] = [
            (keys[i], math.sqrt(sq_distances[i])) for i in order[order != index][:k]
        ]
    return neighbours


def find_tomek_link_keys(points: dict, labels: dict) -> set:
    """Return the keys of all points that belong to a Tomek link."""
    nearest = {
        key: neighbours[0][0]
        for key, neighbours in find_nearest_neighbours(points, 1).items()
        if neighbours
    }
    return {a for a, b in nearest.items() if nearest[b] == a and labels[a] != labels[b]}


def find_nearest_donors(row: tuple, target_col: int, donors: dict, k: int) -> list:
    """Return the keys of the k nearest donors for a column. None marks a missing value."""
    candidates = []
    for key, donor in donors.items():
        sq_diffs = [
            (a - b) ** 2 for a, b in zip(row, donor) if a is not None and b is not None
        ]
        if sq_diffs and donor[target_col] is not None:
            candidates.append((round(sum(sq_diffs) / len(sq_diffs), 6), key))
    return [key for _, key in sorted(candidates)[:k]]


def knn_impute(pdf: pd.DataFrame, n_targets: int) -> np.ndarray:
    """Return the first ``n_targets`` columns with missing values imputed.

    Uses the mean of the three nearest donors, or the column mean if there are no donors.
    """
    rows = dict(
        zip(pdf.index, pdf.astype(object).where(pdf.notna(), None).values.tolist())
    )
    imputed = pdf.to_numpy(float, copy=True)[:, :n_targets]
    for row_idx, col_idx in np.argwhere(np.isnan(imputed)):
        donor_values = [
            rows[key][col_idx]
            for key in find_nearest_donors(rows[pdf.index[row_idx]], col_idx, rows, 3)
        ]
        imputed[row_idx, col_idx] = np.mean(donor_values or pdf.iloc[:, col_idx])
    return imputed


def fit_logistic_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression. The intercept comes last and is also penalised."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + weights)
    return weights


def compute_svm_margins(
    kernel: np.ndarray, y: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Return kernel SVM training margins, solving the dual with maximal violating pair SMO."""
    sign = 2.0 * y - 1
    lower = np.minimum(sign * cost, 0)
    upper = np.maximum(sign * cost, 0)
    beta, residual = np.zeros(len(y)), sign.copy()
    while True:
        i = np.where(beta < upper - 1e-12, residual, -np.inf).argmax()
        j = np.where(beta > lower + 1e-12, residual, np.inf).argmin()
        if residual[i] - residual[j] < 1e-6:
            return kernel @ beta + residual[i]
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper[i] - beta[i], beta[j] - lower[j])
        step = min((residual[i] - residual[j]) / curvature, max_step)
        beta[i] += step
        beta[j] -= step
        residual -= step * (kernel[i] - kernel[j])


def compute_normal_dependence(rho: float, n_rows: int, n_cols: int) -> float:
    """Return the chi-square divergence of a binned bivariate normal from independence.

    Bins form a uniform grid over [-5, 5]. The conditional distribution of y is integrated
    over x, with steps aligned to every bin edge.
    """
    cdf = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2)))
    ys = np.linspace(-5, 5, n_cols + 1)
    xs = np.linspace(-5, 5, n_rows * n_cols * 400 + 1)
    midpoints = (xs[1:] + xs[:-1])[:, None] / 2
    masses = np.diff(cdf(xs))
    conditional_cdf = (
        1.0 * (midpoints < ys)
        if rho == 1
        else cdf((ys - rho * midpoints) / math.sqrt(1 - rho**2))
    )
    joint = (
        (masses[:, None] * np.diff(conditional_cdf))
        .reshape(n_rows, -1, n_cols)
        .sum(axis=1)
    )
    independent = np.outer(masses.reshape(n_rows, -1).sum(axis=1), np.diff(cdf(ys)))
    return ((joint - independent) ** 2 / independent).sum()


def compute_chi_square(a: np.ndarray, b: np.ndarray) -> tuple[float, int, int]:
    """Return Pearson's chi-square and the contingency table shape for two binned arrays."""
    row_idx, col_idx = (np.unique(bins, return_inverse=True)[1] for bins in (a, b))
    observed = np.zeros((row_idx.max() + 1, col_idx.max() + 1))
    np.add.at(observed, (row_idx, col_idx), 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(a)
    return ((observed - expected) ** 2 / expected).sum(), *observed.shape


def leaf_sum(trees: list, record: dict) -> float:
    """Traverse each tree for a record and return the sum of the leaf values."""
    total = 0.0
    for tree in trees:
        node = tree[0]
        while node.feature is not None:
            value = record[node.feature]
            child_id = node.if_below if value < node.threshold else node.if_not_below
            node = tree[node.if_missing if math.isnan(value) else child_id]
        total += node.leaf_value
    return total


def impurity(criterion: str, counts: np.ndarray) -> float:
    """Return the Gini impurity or entropy of the class counts, weighted by the total count."""
    probs = counts[counts > 1e-9] / counts.sum()
    return counts.sum() * (
        1 - probs @ probs if criterion == "gini" else -probs @ np.log2(probs)
    )


def replay_boosting(
    nodes, features, x, y, max_depth, l1, min_gain, exhaustive=True
) -> np.ndarray:
    """Validate each node's statistics against the training data and return the final margins.

    If ``exhaustive``, also check that no other split would give a higher gain.
    """
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}
    margins = np.full(len(y), math.log(y.mean() / (1 - y.mean())))

    def compute_score_and_leaf(rows):
        gradient = (p - y)[rows].sum()
        hessian = (p * (1 - p))[rows].sum()
        shrunk_gradient = np.sign(gradient) * max(abs(gradient) - l1, 0)
        return shrunk_gradient**2 / (hessian + 1), -0.3 * shrunk_gradient / (
            hessian + 1
        )

    def evaluate_split(rows, feature, threshold, missing_left):
        values = x[rows, feature]
        left_mask = np.where(np.isnan(values), missing_left, values < threshold)
        children = rows[left_mask], rows[~left_mask]
        if min((p * (1 - p))[child].sum() for child in children) < 1:
            return -np.inf, children
        return (
            sum(compute_score_and_leaf(child)[0] for child in children)
            - compute_score_and_leaf(rows)[0],
            children,
        )

    def validate_subtree(tree_no, node_no, rows):
        node = nodes_by_id.pop((tree_no, node_no))
        assert node.n_rows == len(rows)
        if exhaustive and node_no < 2**max_depth:
            best_gain = max(
                evaluate_split(rows, feature, threshold, missing_left)[0]
                for feature, values in enumerate(x.T)
                for threshold in np.unique(values[~np.isnan(values)])[1:]
                for missing_left in (False, True)
            )
            assert best_gain <= (min_gain if node.gain is None else node.gain) + 1e-9
        if node.feature is None:
            assert math.isclose(
                node.leaf_value, compute_score_and_leaf(rows)[1], abs_tol=1e-9
            )
            margins[rows] += node.leaf_value
            return
        gain, children = evaluate_split(
            rows, features.index(node.feature), node.threshold, node.missing_left
        )
        assert node_no < 2**max_depth and gain > min_gain
        assert math.isclose(node.gain, gain, abs_tol=1e-7)
        validate_subtree(tree_no, 2 * node_no, children[0])
        validate_subtree(tree_no, 2 * node_no + 1, children[1])

    for round_no in range(1, max(node.tree_no for node in nodes) + 1):
        p = 1 / (1 + np.exp(-margins))
        validate_subtree(round_no, 1, np.arange(len(y)))
    assert not nodes_by_id
    return margins
