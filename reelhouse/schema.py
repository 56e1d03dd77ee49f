"""Column lists shared by the catalogue operators."""

# The twelve text columns of a raw export record, in export order.
RAW_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country",
    "date_added", "release_year", "rating", "duration", "listed_in", "description",
]

# The curated catalogue: the raw columns without rating, in table order.
CATALOGUE_COLUMNS = [c for c in RAW_COLUMNS if c != "rating"]

# Payload columns carried by a change-feed event, in feed order.
CHANGE_PAYLOAD_COLUMNS = [
    "title", "type", "director", "country", "date_added", "release_year",
    "rating", "duration", "listed_in", "description",
]

# Position keys of a landed record.
RECORD_KEY = ["file_id", "record_no"]
