"""Learn a vector space partitioning from the nearest-neighbour graph of a bounded sample.

See Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search",
2020: the graph is split into balanced partitions, and a small classifier is trained on them to
assign any vector to a partition.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING_STEPS = 60
_SWAP_STEPS = 30
_HIDDEN_UNITS = 128
_EPOCHS, _MIN_STEPS = 30, 300
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1.0


def _bisect_graph(
    n_nodes: int, edges: np.ndarray, n_left: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of ``n_left`` nodes with a small edge cut, by spectral bisection and swaps."""
    sources, targets = np.concatenate([edges, edges[:, ::-1]]).T
    degrees = np.bincount(sources, minlength=n_nodes) + 1
    embedding = rng.standard_normal(n_nodes)
    for _ in range(_SMOOTHING_STEPS):
        embedding = (
            embedding + np.bincount(sources, embedding[targets], n_nodes)
        ) / degrees
        embedding -= np.average(embedding, weights=degrees)
    is_left = np.argsort(np.argsort(embedding)) < n_left

    for _ in range(_SWAP_STEPS):
        gains = np.bincount(
            sources, 2.0 * (is_left[sources] != is_left[targets]) - 1, n_nodes
        )
        # Consider only a random subset per iteration, or adjacent nodes would oscillate.
        candidates = np.argsort(-gains, kind="stable")[rng.random(n_nodes) < 0.3]
        left = candidates[is_left[candidates]]
        right = candidates[~is_left[candidates]]
        left, right = left[: len(right)], right[: len(left)]
        should_swap = gains[left] + gains[right] > 0
        is_left[left[should_swap]], is_left[right[should_swap]] = False, True
    return is_left


def partition_graph(
    n_nodes: int, edges: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition by recursive bisection. Sizes are equal up to rounding."""
    labels = np.zeros(n_nodes, np.int64)
    if n_partitions > 1:
        half = n_partitions // 2
        is_left = _bisect_graph(n_nodes, edges, n_nodes * half // n_partitions, rng)
        for mask, offset, count in (
            (is_left, 0, half),
            (~is_left, half, n_partitions - half),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[mask[edges].all(1)]]
            labels[mask] = offset + partition_graph(
                mask.sum(), subgraph_edges, count, rng
            )
    return labels


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer that predicts which partitions contain a vector's neighbours."""

    centre: np.ndarray
    scale: float
    weights: tuple[np.ndarray, ...]

    @property
    def n_partitions(self) -> int:
        return len(self.weights[-1])

    def layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = ((vectors - self.centre) / self.scale).clip(-100, 100)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def likeliest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` partitions for each vector, in descending order of probability."""
        top_k = np.empty((len(vectors), k), np.int32)
        for start in range(0, len(vectors), _BATCH_ROWS):
            neg_logits = -self.layers(vectors[start : start + _BATCH_ROWS])[2]
            unsorted_top_k = np.argpartition(neg_logits, k - 1)[:, :k]
            order = np.take_along_axis(neg_logits, unsorted_top_k, 1).argsort()
            top_k[start : start + _BATCH_ROWS] = np.take_along_axis(
                unsorted_top_k, order, 1
            )
        return top_k


def fit_router(
    vectors: np.ndarray, neighbours: np.ndarray, n_partitions: int, seed: int
) -> Router:
    """Partition the k-NN graph given by ``neighbours`` and train a router on the partition labels.

    Each vector's target is the distribution of labels over itself and its neighbours. Training
    uses Adam with weight decay.
    """
    rng = np.random.default_rng(seed)
    n_rows, n_dims = vectors.shape
    edges = np.column_stack(
        [np.repeat(np.arange(n_rows), neighbours.shape[1]), neighbours.ravel()]
    )
    labels = partition_graph(n_rows, edges, n_partitions, rng)
    targets = np.column_stack([labels, labels[neighbours]])

    centre = np.median(vectors, 0)
    scale = (
        np.median(np.linalg.norm(vectors - centre, axis=1)) / n_dims**0.5
        or vectors.std()
        or 1
    )
    weights = (
        rng.standard_normal((n_dims, _HIDDEN_UNITS)) / n_dims**0.5,
        np.zeros(_HIDDEN_UNITS),
        np.zeros((_HIDDEN_UNITS, n_partitions)),
        np.zeros(n_partitions),
    )
    router = Router(centre, float(scale), weights)
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    n_steps = max(_EPOCHS * n_rows // _BATCH_ROWS, _MIN_STEPS)
    for step in range(1, n_steps + 1):
        rows = rng.integers(n_rows, size=min(_BATCH_ROWS, n_rows))
        inputs, hidden, logits = router.layers(vectors[rows])
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        error = exp_logits / exp_logits.sum(1, keepdims=True)
        np.subtract.at(
            error, (np.arange(len(rows))[:, None], targets[rows]), 1 / targets.shape[1]
        )
        hidden_error = error @ weights[2].T * (hidden > 0)
        grads = (
            inputs.T @ hidden_error,
            hidden_error.sum(0),
            hidden.T @ error,
            error.sum(0),
        )
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        for weight, grad, (avg, avg_sq) in zip(weights, grads, moments):
            avg += 0.1 * (grad - avg)
            avg_sq += 0.01 * (grad**2 - avg_sq)
            update = avg / (1 - 0.9**step) / (np.sqrt(avg_sq / (1 - 0.99**step)) + 1e-8)
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
    return router
