"""Risk models for a binary outcome: features, training with MLlib, evaluation, scoring and explanation.

Rows are represented as *examples*: an `id`, a `label` if known, and an array of unscaled feature `values`.
"""
