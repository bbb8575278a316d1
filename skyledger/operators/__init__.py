"""DataFrame operators: ordering within keys, state and history folds, analytics,
constraints, commands and table generation."""
