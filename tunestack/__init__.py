"""Music-catalog reconciliation on Apache Spark.

Links playlist exports to the files of a music library by normalised
artist and title keys, reports missing tracks, unreferenced files and
playlist coverage, renders device playlists and plans the filing of new
downloads. Every operation is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
