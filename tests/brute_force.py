"""Brute-force reference implementations of the models and metrics, for data that fits in memory."""

from __future__ import annotations

import numpy as np


def silhouette_values(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for i, (point, cluster) in enumerate(zip(points, cluster_indices)):
        if sizes[cluster] > 1:
            distance_sums = np.bincount(
                cluster_indices, np.linalg.norm(points - point, axis=1)
            )
            intra_dist = distance_sums[cluster] / (sizes[cluster] - 1)
            inter_dist = np.delete(distance_sums / sizes, cluster).min()
            scores[i] = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if intra_dist or inter_dist
                else 0
            )
    return scores


def ward_labels(points: np.ndarray, k: int) -> np.ndarray:
    """Compute exact Ward cluster labels with the nearest-neighbour chain algorithm."""
    centroids = points.astype(float)
    sizes = np.ones(len(points))
    active = np.ones(len(points), dtype=bool)
    merges, chain = [], []
    while len(merges) < len(points) - 1:
        chain = chain or [int(active.argmax())]
        current = chain[-1]
        costs = (
            sizes
            * sizes[current]
            / (sizes + sizes[current])
            * ((centroids - centroids[current]) ** 2).sum(axis=1)
        )
        costs[~active] = costs[current] = np.inf
        if len(chain) > 1 and costs[chain[-2]] <= costs.min():
            current, neighbour = chain.pop(), chain.pop()
            merges.append((costs[neighbour], current, neighbour))
            centroids[current] = np.average(
                centroids[[current, neighbour]],
                axis=0,
                weights=sizes[[current, neighbour]],
            )
            sizes[current] += sizes[neighbour]
            active[neighbour] = False
        else:
            chain.append(int(costs.argmin()))
    labels = np.arange(len(points))
    for _, cluster, neighbour in sorted(merges)[: len(points) - k]:
        labels[labels == labels[neighbour]] = labels[cluster]
    return labels


def relabel_by_first_occurrence(labels: np.ndarray) -> list[int]:
    """Renumber labels from 0 in order of first occurrence."""
    label_to_index: dict = {}
    return [label_to_index.setdefault(label, len(label_to_index)) for label in labels]


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the sum of squared distances from each point to its cluster centroid."""
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def standardized(points: np.ndarray, train_points: np.ndarray) -> np.ndarray:
    """Convert points to z-scores using the training statistics and append an intercept column."""
    stddevs = np.where(np.ptp(train_points, axis=0) > 0, train_points.std(axis=0), 1)
    return np.column_stack(
        [(points - train_points.mean(axis=0)) / stddevs, np.ones(len(points))]
    )


def logistic_probabilities(
    train_points: np.ndarray, labels: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression to convergence and predict probabilities in sorted class order."""
    features = standardized(train_points, train_points)
    one_hot = labels[:, None] == np.unique(labels)
    n_classes = one_hot.shape[1]
    n_features = features.shape[1]
    penalty = np.tile(np.append(np.ones(n_features - 1), 0), n_classes)

    def predict_proba(rows: np.ndarray, flat_weights: np.ndarray) -> np.ndarray:
        logits = rows @ flat_weights.reshape(n_classes, n_features).T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    weights = np.zeros(n_classes * n_features)
    for _ in range(500):
        p = predict_proba(features, weights)
        gradient = ((p - one_hot).T @ features).ravel() + penalty * weights
        if np.abs(gradient).max() < 1e-8:
            return predict_proba(standardized(points, train_points), weights)
        softmax_jacobian = p[:, :, None] * (np.eye(n_classes) - p[:, None, :])
        hessian = np.einsum(
            "nab,ni,nj->aibj", softmax_jacobian, features, features, optimize=True
        )
        step = np.linalg.lstsq(
            hessian.reshape(len(weights), -1) + np.diag(penalty), gradient
        )[0]
        weights -= step / max(1, np.abs(step).max())
    raise AssertionError("Newton's method did not converge.")


def f1_scores(y_true: np.ndarray, y_pred: np.ndarray) -> dict[str, float]:
    """Compute the ``macro`` and ``weighted`` averages of the per-class F1 scores."""
    classes = sorted({*y_true, *y_pred})
    support = np.array([(y_true == label).sum() for label in classes])
    true_positives = np.array(
        [((y_true == label) & (y_pred == label)).sum() for label in classes]
    )
    f1 = 2 * true_positives / (support + [(y_pred == label).sum() for label in classes])
    return {"macro": f1.mean(), "weighted": np.average(f1, weights=support)}


def least_squares_predictions(
    train_points: np.ndarray, targets: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Fit ordinary least squares with an intercept and return predictions for ``points``."""
    coefficients = np.linalg.lstsq(standardized(train_points, train_points), targets)[0]
    return standardized(points, train_points) @ coefficients


def r2(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    """Compute the coefficient of determination (R-squared)."""
    return 1 - ((y_true - y_pred) ** 2).mean() / y_true.var()
