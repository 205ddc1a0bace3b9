"""Structured Streaming jobs over the call-file drop and the loan-application topic."""
