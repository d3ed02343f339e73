"""Structured Streaming jobs that update tables incrementally as data arrives.

A sale may be filed decades late and still counts toward the month in which it took place. The jobs
therefore use no watermarks, and keep unbounded state in tables rather than in executor memory.
"""
