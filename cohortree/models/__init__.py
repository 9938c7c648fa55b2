"""Models fitted from aggregates: centroids, mixtures, decision rules and regressions."""
