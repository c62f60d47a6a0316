"""Structured Streaming versions of the curation and counting jobs.

Every micro-batch is merged to one row per incident (partial aggregation, so
re-delivered copies collapse before the shuffle), reduced to the typed columns
that a job needs, and written with ``overwrite`` under its batch id.  A trigger
costs the size of its batch, a batch replayed after a failure rewrites the same
rows, and results merge the log with "latest ``updated_on`` wins".  Nothing is
dropped for lateness.
"""
