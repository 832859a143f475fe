"""Structured Streaming jobs.

Late lines and duplicate messages can arrive after any delay, so the jobs use no watermarks. State is stored
in RocksDB as one fixed-size row per message, order or group. Each job stores its checkpoint next to its
output table and resumes from it when restarted on the same directory.
"""
