"""peerbook: Spark jobs for peer-to-peer crypto/fiat order data.

Batch: landing observations -> bronze -> silver -> two gold star schemas.
Order table: keyed upserts, quality checks, change feeds and alerts.
Streams: the same rules as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
