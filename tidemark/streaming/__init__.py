"""Streaming forms of the jobs on Structured Streaming.

Every streaming job takes a streaming DataFrame of raw rows, keeps event time
with a watermark, and writes through ``foreachBatch`` into one folder per
micro-batch id, so a batch that is replayed after a failure overwrites its own
output instead of doubling it. Progress and operator state live under the
checkpoint folder, so a stopped job resumes where it left off.

Bounded replays end with an end-of-input marker (``end_of_input_rows``): a row
with no key whose event time lies past all data. It moves the watermark beyond
every open window and deadline, so the job closes them all, as a streaming
engine does when a bounded source ends. The marker never reaches any output.
"""
