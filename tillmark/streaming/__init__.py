"""Structured Streaming jobs that incrementally update warehouse tables as receipts arrive.

Receipts can arrive weeks late and none may be dropped, so no job uses a watermark.

Stateful queries run without adaptive query execution, so they cannot split a skewed join key.
Jobs that need a join therefore reduce each micro-batch to partial aggregates and merge them into
the stored rows by key. The receipt import needs no such join and uses the state store.
"""
