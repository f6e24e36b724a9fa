"""Structured Streaming pipelines over the message log.

The topic is read from its earliest message; progress is checkpointed at a
caller-given folder, so a restart resumes where the last run stopped and a
run with nothing new writes nothing. ``available_now=True`` processes what is
there and stops (scheduled runs and tests); ``False`` keeps the query
running with the default trigger.
"""
