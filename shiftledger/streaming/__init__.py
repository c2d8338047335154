"""Structured Streaming versions of the jobs, which update stored tables incrementally as rows arrive.

Timecards and flight records can arrive months late and must still be counted, so no stream sets a
watermark. Restarting a stream on the same directory neither loses nor duplicates data.
"""
