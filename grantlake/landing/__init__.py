"""Landing layer: ingest the API request log into JSON Lines files and report on their contents."""
