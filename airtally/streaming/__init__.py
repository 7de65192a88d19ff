"""Tables maintained incrementally with Structured Streaming.

Records can arrive weeks late and must not be dropped, so no stream uses a watermark. Regardless of
arrival order and micro-batch boundaries, each table converges to the result of a batch job over all rows.
"""
