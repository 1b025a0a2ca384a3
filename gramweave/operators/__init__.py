"""DataFrame-in, DataFrame-out operators of the classifier pipeline."""
