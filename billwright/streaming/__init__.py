"""Jobs that read input tables as streams and incrementally update a stored result.

Each job processes all available files, stops, and returns the stored result. When rerun with the
same ``output``, it resumes from its checkpoint, including after a crash. There are no watermarks:
late invoices are never dropped, so results do not depend on arrival order.

All options except ``batch_bytes`` must stay the same after a job's first run. The default ``state_partitions``
is based on the input size at that time, so set it higher for a stream that starts small and will grow.
"""
