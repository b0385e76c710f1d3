"""Structured Streaming jobs over a landing folder of booking files.

Each job reads newly landed JSON files with the declared landing schema,
keeps its progress in a checkpoint folder, and commits each micro-batch
once, so stopping and restarting neither loses nor repeats a file.
"""
