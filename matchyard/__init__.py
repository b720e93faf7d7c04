"""A Spark warehouse for competitive gaming data, from landed API responses to tested marts."""

__version__ = "0.1.0"
