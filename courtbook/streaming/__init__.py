"""Structured Streaming jobs that consume the message stream.

None of them sets a watermark: messages can arrive days late and must not be dropped. Each `start`
function takes a stream of deliveries and an output folder, which also holds its checkpoint. With
`interval_seconds=None`, a job processes all available data and stops. On restart, it resumes from
its checkpoint.
"""
