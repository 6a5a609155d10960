"""Structured Streaming jobs: each reads a folder of arriving files, keeps its
progress in a checkpoint folder, and can be stopped and restarted without
losing or repeating rows."""
