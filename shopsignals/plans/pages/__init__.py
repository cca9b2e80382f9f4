"""URL popularity from web server access logs, including the effect of late-arriving requests."""
