"""DataFrame-to-DataFrame analyses over posts, likes, words and deliveries.

Operators are lazy: they build a plan and leave execution to the caller. The few
that must act (key assertions, row counts for sampling, size checks before a
broadcast) say so in their docstrings.
"""
