"""Training, persistence, scoring and explainability for boosted-tree models of finishing time."""
