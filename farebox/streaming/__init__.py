"""The reports as Structured Streaming queries over tables and over files
landing in a folder: append and update mode, checkpointed and restartable."""
