"""Iterative jobs that run records through a feedback loop until an exit condition is met."""
