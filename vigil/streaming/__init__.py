"""Structured Streaming jobs: live ingest, native windowed detection, the cursor-exact
watch job and alert consumption.  Every query writes through a checkpointed sink,
so a restart resumes where it stopped and a retried micro-batch adds nothing twice.
"""
