"""Restartable jobs that apply the operators and commit their results to a warehouse."""
