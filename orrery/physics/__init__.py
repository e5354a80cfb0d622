"""Physics analyses of recorded body states, used to review simulation runs."""
