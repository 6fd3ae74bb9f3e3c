"""Structured Streaming jobs: alert files, failed-payment counts and silver transactions.

All run with a checkpoint on shared storage, so a stop at any point and a restart neither
repeats nor loses output. ``trigger(availableNow=True)`` processes what has landed and
stops; the same queries run continuously with a processing-time trigger.
"""
