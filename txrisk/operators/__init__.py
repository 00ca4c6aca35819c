"""DataFrame operators: cleaning, rolling features, selection, codecs, models, metrics."""
