"""Structured Streaming jobs: the same shop rules applied continuously to arriving logs.

Every job reads a log as a stream, removes redelivered copies by
the request's seq, whatever order files arrive in, and writes each
micro-batch's results once under its batch id followed by a commit record,
so a batch replayed after a restart is recognised and not applied twice.
"""
