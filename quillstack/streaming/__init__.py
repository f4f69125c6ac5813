"""Structured Streaming jobs: continuous versions of the batch jobs that keep
their progress in a checkpoint and survive restarts."""
