"""Structured Streaming jobs: the unattended reload of concordance deliveries and the
account edit feed. Both run ``foreachBatch`` over a file stream, keep their progress in a
streaming checkpoint, and write idempotently per batch so a replayed batch changes nothing."""
