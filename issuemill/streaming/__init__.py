"""Structured Streaming jobs that keep the store's tables up to date.

No stream uses a watermark to drop late data: the service must count every row, however late it arrives.
"""
