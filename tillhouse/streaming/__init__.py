"""Streaming loads that process input as it arrives.

Late rows must never be dropped, so a watermark could never evict entries from a state store. State
is kept in the persisted tables instead: a micro-batch updates only the dates or keys it contains,
and executors hold no state between batches. Every batch is idempotent, which together with
checkpointing gives exactly-once semantics.
"""
