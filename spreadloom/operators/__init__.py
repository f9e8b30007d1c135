"""DataFrame operators shared across jobs. None of them shuffles all of a symbol's rows into a single task."""
