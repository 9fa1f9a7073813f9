"""DataFrame-to-DataFrame operators: statistics, lookups, ranking, factor
models, similarity, content features, search, real-time scoring, blending
and table maintenance."""
