"""DataFrame -> DataFrame operators: typing, marts, checks, quality, calls and messages."""
