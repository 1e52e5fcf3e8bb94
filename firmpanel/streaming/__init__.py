"""Structured Streaming jobs that update the tables incrementally as data arrives.

Register rows can arrive years late, so no job uses a watermark to drop late data. Each job keeps
its checkpoint in its output directory and can be stopped and restarted at any point.
"""
