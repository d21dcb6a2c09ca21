"""starhold: a PySpark engine for tabular binary classification of passenger manifests.

The package turns labelled and unlabelled manifest tables into cleaned features, reproducible
stratified splits, a distributed approximate RBF-kernel support vector machine, cross-validated
hyperparameter search, evaluation reports and batch scoring. Every step is a Spark job.
"""

__all__ = ["schema"]
