"""Tree models trained on histograms that Spark aggregates across training data partitions."""
