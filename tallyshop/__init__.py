"""Spark-native analytics for online-shop activity events.

Shop events arrive as JSON messages on a topic. They are archived by hour and
summed into quantity views at nine time/location grains. Everything here is a
DataFrame transformation or a Structured Streaming query, so the same code runs
on a laptop session and on a large cluster.
"""
