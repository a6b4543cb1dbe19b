"""Column names and types for the exports and change feeds."""

# Columns of the track and artist exports, in file order.
TRACK_COLUMNS = (
    "id",
    "name",
    "popularity",
    "duration_ms",
    "explicit",
    "artists",
    "id_artists",
    "release_date",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
)
ARTIST_COLUMNS = ("id", "followers", "genres", "name", "popularity")

# Non-key track columns in an export or update.
TRACK_FIELDS = TRACK_COLUMNS[1:]

# Audio features on a scale from 0 to 1; loudness (dB) and tempo (BPM) use their own units.
UNIT_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)
AUDIO_FEATURES = (*UNIT_FEATURES, "loudness", "tempo")
MEASURES = ("popularity", "duration_minutes", *AUDIO_FEATURES)

# Target type of each numeric field in the silver layer; see `functions.numbers.parse_number`.
TRACK_NUMERIC_TYPES = {
    **dict.fromkeys(
        ("popularity", "duration_ms", "key", "mode", "time_signature"), "int"
    ),
    **dict.fromkeys(AUDIO_FEATURES, "double"),
}
ARTIST_NUMERIC_TYPES = {"followers": "count", "popularity": "int"}
# The explicit flag stays a string in silver and is parsed as a number from the gold layer onward.
ALL_TRACK_NUMERIC_TYPES = {**TRACK_NUMERIC_TYPES, "explicit": "int"}

# Earliest release year included in the gold layer.
MIN_RELEASE_YEAR = 1920


def _string_schema(*columns: str) -> str:
    return ", ".join(f"{name} string" for name in columns)


_UPDATE_SCHEMA = "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz"
_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

# Input table schemas. Export fields stay strings until the silver layer validates them.
INPUT_SCHEMAS = {
    "raw_tracks": _string_schema(*TRACK_COLUMNS),
    "raw_artists": _string_schema(*ARTIST_COLUMNS),
    "track_updates": f"{_UPDATE_SCHEMA}, op string, {_string_schema(*TRACK_COLUMNS)}",
    "artist_updates": f"{_UPDATE_SCHEMA}, {_string_schema(*ARTIST_COLUMNS)}",
    "release_tracks": "release_id bigint, track_no int, track_id string",
    "track_csv_lines": _LINES_SCHEMA,
    "artist_csv_lines": _LINES_SCHEMA,
}
