"""Structured Streaming jobs over the order feed and the order deliveries.

Each job reads its source with ``readStream`` and a declared schema, and
applies every micro-batch with ``foreachBatch`` to tables stored by day.
The stored tables are the exact state: a batch first removes what is
already stored (by content), so a batch replayed after a restart adds
nothing, and the checkpoint folder records how far the stream has been
read. The stream can be cut into batches in any way and late rows are
never dropped, because no state is evicted by a watermark.
"""
