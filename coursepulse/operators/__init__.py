"""Reusable DataFrame operators: size-checked joins, distributed ranking, statistics, and the
arrival order of file-backed feeds with running maxima along it."""
