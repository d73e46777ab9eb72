"""Jobs that process the web shop's clickstream events."""
