"""Domain-independent utilities: skew-resistant shuffles, ranking, quantiles, graphs and safe writes."""
