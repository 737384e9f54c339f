"""DataFrame operators: cleaning, features, model fits and scoring, evaluation, feeds and reports."""
