"""Structured Streaming versions of the incremental jobs.

Each stream checkpoints its progress, so a restart resumes after the last
committed micro-batch.  Stateful results are kept as tables, not in the
state store: a micro-batch first lands its rows (or partial counts) under
its own batch id, replacing that batch's earlier attempt, then rebuilds the
days it touched from everything landed.  Replaying a batch after a failure
therefore rewrites the same files, and no row is counted twice or lost.
"""
