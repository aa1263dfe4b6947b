"""Streaming forms of the feed's jobs.

Each job is a Structured Streaming query whose micro-batches are processed
by ``foreachBatch`` with the batch operators of :mod:`shopwire.operators`.
State that must outlive a micro-batch (per-device first days, pending
payment events, dimension tables, rule versions used) is kept as tables in
per-batch folders ``batch_id=<n>`` under a state folder: a retried batch
overwrites its own folder and reads only folders of earlier batches, so
retries and restarts from the checkpoint change nothing.
"""
