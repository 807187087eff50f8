"""ludora: a Spark-native content-based game recommender.

Raw crawl data (store catalog records, API replies, message streams, player
libraries and friend lists) becomes typed tables; item text becomes sparse term
counts; every game gets its nearest games of the same genre set; every user
gets recommendations from their most-played games; friend networks are
expanded hop by hop. Everything is expressed as DataFrame / Spark SQL /
Structured Streaming plans so that Catalyst and adaptive execution choose the
physical strategy.
"""

__version__ = "0.1.0"
