"""Music catalogue ingestion, yearly charts, audio features and the artist collaboration network."""
