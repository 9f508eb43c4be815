"""The batch jobs run incrementally with Structured Streaming.

Each job is two streaming queries over the same source: accepted rows to
the target and rejected rows to a quarantine. Both sinks are Spark file
sinks (a catalog table or a text folder), which commit each micro-batch
through their own log, and each query keeps its progress in a checkpoint
folder; after a stop, a restart resumes from the last committed batch and
writes no line twice. ``trigger="available_now"`` processes what has
landed and stops, which suits scheduled runs. No operator here holds
state, so no watermark is needed.
"""

from quayside.streaming.contacts import stream_load_contacts
from quayside.streaming.transactions import stream_normalize_dates

__all__ = ["stream_load_contacts", "stream_normalize_dates"]
