"""Approximate aggregates from mergeable sketches whose size is independent of the user count."""
