"""Structured Streaming jobs that incrementally update stored tables as sales files arrive.

Sales can arrive years late, so the jobs use no watermarks and never drop rows. A job restarted
with the same ``output`` folder resumes where it stopped.
"""
