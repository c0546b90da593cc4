"""Spark jobs over three logs: offers shown (prints), clicked (taps) and paid for (pays)."""

__version__ = "0.2.0"
