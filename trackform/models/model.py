"""Finishing-time model: an additive regression tree ensemble with medians for imputation."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd

from trackform.errors import InputError
from trackform.models.trees import Tree

NODE_TYPES = {
    "tree_no": "int",
    "node_no": "int",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
    "left_node": "int",
    "right_node": "int",
    "leaf_value": "double",
    "cover": "bigint",
    "gain": "double",
}

# Every task gets a copy of the model. This many nodes take about 200 MB, four times the largest
# model that the default hyperparameter search can produce.
MAX_NODES = 4_200_000


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A regression tree ensemble.

    The keys of ``medians`` define the feature order; ``nodes`` follows the ``NODE_TYPES`` schema.
    """

    name: str
    base_score: float
    medians: dict[str, float | None]
    nodes: pd.DataFrame
    target: str = "est_time"

    def __post_init__(self) -> None:
        if not self.medians:
            raise InputError(f"Model {self.name} has no stored feature list")
        if not 0 < len(self.nodes) <= MAX_NODES:
            raise InputError(
                f"Model {self.name} must have between 1 and {MAX_NODES} tree nodes"
            )
        unknown_features = set(self.nodes.feature[~self.nodes.is_leaf]) - set(
            self.medians
        )
        if unknown_features:
            raise InputError(
                f"Model {self.name} splits on unlisted features: {sorted(unknown_features)}"
            )

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    @cached_property
    def trees(self) -> list[Tree]:
        return [
            self._tree(tree_no, nodes)
            for tree_no, nodes in self.nodes.groupby("tree_no")
        ]

    def up_to_tree(self, tree_no: int) -> Self:
        """Return the model truncated to the trees up to and including ``tree_no``."""
        return replace(self, nodes=self.nodes[self.nodes.tree_no <= tree_no])

    def _tree(self, tree_no: int, nodes: pd.DataFrame) -> Tree:
        get_indices = pd.Index(nodes.node_no).get_indexer
        is_leaf = nodes.is_leaf.to_numpy()
        children = np.stack(
            [get_indices(nodes.left_node), get_indices(nodes.right_node)], axis=1
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        (root,) = get_indices([0])

        depth, level = 0, np.array([root])
        while not is_leaf[level].all() and depth < len(nodes):
            depth = depth + 1
            level = np.unique(children[level])
        if root < 0 or children.min() < 0 or depth == len(nodes):
            raise InputError(f"Tree {tree_no} of model {self.name} is not whole")

        return Tree(
            number=int(tree_no),
            root=int(root),
            depth=depth,
            feature=pd.Index(self.features).get_indexer(nodes.feature).clip(min=0),
            threshold=nodes.threshold.to_numpy(),
            children=children,
            value=nodes.leaf_value.to_numpy(),
            cover=nodes.cover.to_numpy(dtype=float),
        )
