"""DataFrame-to-DataFrame operators: dedupe, cleaning, spatial joins, profiles, splits, vectors and models."""
