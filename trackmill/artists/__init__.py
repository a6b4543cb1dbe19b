"""Artist and genre gold tables, built from deduplicated tracks and artists.

Credits can be heavily skewed: one artist id, such as a compilation series, may cover a large share
of all tracks. Tracks are therefore pre-aggregated before joining to artists wherever possible.
"""
