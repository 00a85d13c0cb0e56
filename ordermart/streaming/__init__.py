"""Structured Streaming jobs that process new export or feed files as they arrive.

Each job processes the available files and returns, or runs indefinitely if ``every`` sets a trigger
interval. Checkpoints are stored in the target, so a restarted job resumes where it stopped.
"""

# Maximum number of input files per micro-batch.
FILES_PER_BATCH = 1_000
