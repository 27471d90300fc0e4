"""The warehouse models (staging, fact, calendar, zones) and the jobs that build and refresh them."""
