"""Individual steps of the silver and gold jobs, each runnable standalone on the full logs.

Use them to inspect intermediate results when debugging a published metric. They use the same
operators as the jobs.
"""
