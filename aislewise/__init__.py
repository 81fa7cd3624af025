"""Product recommendations for a shop, computed with Spark from ratings, a catalogue and a rating stream."""

__version__ = "0.1.0"
