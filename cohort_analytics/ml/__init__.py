"""Early-warning classifiers: features, training and selection, evaluation, scoring."""
