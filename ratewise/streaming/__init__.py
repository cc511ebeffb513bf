"""Structured Streaming jobs over the live quote and page feeds.

Each job reads landed files as a stream (``maxFilesPerTrigger`` bounds a
micro-batch), keeps its progress in a checkpoint folder and, per
micro-batch, writes a new version of its stored table keyed by the batch
id.  A batch replayed after a failure rebuilds its own version from the
previous one, so the stored table changes exactly once per batch; merges are
ordered by the records' own positions, so replaying any batch changes
nothing.
"""
